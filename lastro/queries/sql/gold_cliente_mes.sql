SELECT cliente_sk, cliente_id, ano_transacao, mes_transacao, count(*) AS quantidade_transacoes,
       sum(valor)::DECIMAL(28, 2) AS valor_total_transacionado,
       ((((2000000 * sum(valor))::HUGEINT + sign(sum(valor)) * count(valor))
         // nullif(2 * count(valor), 0))::DECIMAL(28, 0) * 0.000001)::DECIMAL(22, 6)
           AS ticket_medio,
       max(valor) AS maior_valor_transacao, min(valor) AS menor_valor_transacao,
       count(*) FILTER (possui_estorno) AS quantidade_transacoes_estornadas,
       count(*) FILTER (nivel_risco = 'ALTO') AS quantidade_transacoes_alto_risco,
       count(*) FILTER (status_transacao = 'APROVADA') AS quantidade_transacoes_aprovadas,
       count(*) FILTER (status_transacao <> 'APROVADA') AS quantidade_transacoes_nao_aprovadas,
       (20000 * quantidade_transacoes_estornadas + count(*)) // (2 * count(*)) / 100
           AS percentual_estorno,
       (20000 * quantidade_transacoes_alto_risco + count(*)) // (2 * count(*)) / 100
           AS percentual_alto_risco
FROM gold_fato_transacao
WHERE cliente_id IS NOT NULL
GROUP BY cliente_sk, cliente_id, ano_transacao, mes_transacao
