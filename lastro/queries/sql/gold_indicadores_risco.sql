SELECT *,
       (20000 * quantidade_alto_risco + quantidade_transacoes) // (2 * quantidade_transacoes) / 100
           AS percentual_transacoes_alto_risco,
       CASE WHEN quantidade_alto_risco >= 3 OR quantidade_alto_risco_com_estorno >= 1 THEN 'ALTO'
            WHEN quantidade_medio_risco >= 2 OR quantidade_alto_risco >= 1 THEN 'MEDIO'
            ELSE 'BAIXO' END AS classificacao_risco_cliente
FROM (
    SELECT cliente_sk, cliente_id, count(*) AS quantidade_transacoes,
           sum(quantidade_eventos_risco)::BIGINT AS quantidade_eventos_risco,
           count(*) FILTER (nivel_risco = 'ALTO') AS quantidade_alto_risco,
           count(*) FILTER (nivel_risco = 'MEDIO') AS quantidade_medio_risco,
           count(*) FILTER (nivel_risco = 'BAIXO') AS quantidade_baixo_risco,
           count(*) FILTER (possui_estorno) AS quantidade_transacoes_estornadas,
           count(*) FILTER (possui_estorno AND nivel_risco = 'ALTO')
               AS quantidade_alto_risco_com_estorno,
           max(ultima_data_evento_risco) AS ultima_data_evento_risco
    FROM gold_fato_transacao
    WHERE cliente_id IS NOT NULL
    GROUP BY ALL
)
