SELECT 'eventos_risco' AS entidade, evento_risco_id AS registro_id, transacao_id,
       data_evento AS data_registro, _batch_id
FROM latest_eventos_risco
UNION ALL
SELECT 'estornos', estorno_id, transacao_id, data_estorno, _batch_id FROM latest_estornos
