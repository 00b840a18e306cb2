SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    data_evento::VARCHAR, evento_risco_id, modelo_risco_versao, nivel_risco, score_risco::VARCHAR,
    tipo_evento, transacao_id
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(score_risco AS DECIMAL(10, 4)) AS score_risco,
        try_cast(data_evento AS TIMESTAMP) AS data_evento
    )
    FROM judged_eventos_risco
    WHERE _quarantine_reason = ''
)
