SELECT cliente_id, transacoes_criticas, quantidade_alto_risco AS alto_risco_atual,
       alto_risco_revisto, classificacao_risco_cliente AS classificacao_atual,
       CASE WHEN alto_risco_revisto >= 3 OR high_refunded >= 1 THEN 'ALTO' ELSE 'MEDIO' END
           AS classificacao_revista,
       classificacao_atual <> classificacao_revista AS reclassificado
FROM (
    SELECT cliente_id, count(*) FILTER (critical) AS transacoes_criticas,
           count(*) FILTER (critical OR nivel_risco = 'ALTO') AS alto_risco_revisto,
           count(*) FILTER ((critical OR nivel_risco = 'ALTO') AND possui_estorno) AS high_refunded
    FROM (
        SELECT *, transacao_id IN (
            SELECT transacao_id FROM silver_eventos_risco WHERE nivel_risco = 'CRITICO'
        ) AS critical
        FROM gold_fato_transacao
    )
    GROUP BY ALL
)
JOIN gold_indicadores_risco USING (cliente_id)
WHERE transacoes_criticas > 0
