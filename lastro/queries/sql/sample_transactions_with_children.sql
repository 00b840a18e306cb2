WITH drawn AS (
    SELECT transacao_id, data_transacao
    FROM silver_transacoes ORDER BY sha256('42||' || transacao_id) LIMIT 600
)
SELECT 'transacoes' AS entidade, transacao_id AS registro_id, transacao_id,
       data_transacao AS data_registro
FROM drawn
UNION ALL
SELECT * EXCLUDE (_batch_id) FROM child_events SEMI JOIN drawn USING (transacao_id)
