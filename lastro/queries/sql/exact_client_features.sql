SELECT cliente_sk, cliente_id, segmento_cliente, status_cliente, uf,
       coalesce(accounts, 0) AS quantidade_contas, coalesce(cards, 0) AS quantidade_cartoes,
       coalesce(balance, 0) AS saldo_total, coalesce(credit, 0) AS limite_credito_total,
       coalesce(card_limit, 0) AS limite_cartao_total, coalesce(n, 0) AS quantidade_transacoes,
       coalesce(total, 0) AS valor_total_transacionado,
       coalesce((((2000000 * total)::HUGEINT + sign(total) * valued)
                 // nullif(2 * valued, 0))::DECIMAL(28, 0) * 0.000001, 0) AS ticket_medio,
       ultima_data_transacao, coalesce(refunded, 0) AS quantidade_transacoes_estornadas,
       coalesce(pix, 0) AS quantidade_transacoes_pix,
       coalesce(high, 0) AS quantidade_transacoes_alto_risco,
       coalesce(classificacao_risco_cliente, 'SEM_MOVIMENTACAO') AS classificacao_risco_cliente,
       coalesce((20000 * refunded + n) // (2 * n) / 100, 0) AS percentual_estorno,
       coalesce((20000 * pix + n) // (2 * n) / 100, 0) AS percentual_pix
FROM gold_dim_cliente
LEFT JOIN (
    SELECT cliente_id, count(*) AS accounts, sum(saldo) AS balance, sum(limite_credito) AS credit
    FROM gold_dim_conta GROUP BY ALL
) USING (cliente_id)
LEFT JOIN (
    SELECT cliente_id, count(*) AS cards, sum(limite_cartao) AS card_limit
    FROM gold_dim_cartao GROUP BY ALL
) USING (cliente_id)
LEFT JOIN (
    SELECT cliente_id, count(*) AS n, count(valor) AS valued, sum(valor) AS total,
           max(data_transacao) AS ultima_data_transacao,
           count(*) FILTER (possui_estorno) AS refunded,
           count(*) FILTER (tipo_transacao = 'PIX') AS pix,
           count(*) FILTER (nivel_risco = 'ALTO') AS high
    FROM gold_fato_transacao GROUP BY ALL
) USING (cliente_id)
LEFT JOIN (
    SELECT cliente_id, classificacao_risco_cliente FROM gold_indicadores_risco
) USING (cliente_id)
