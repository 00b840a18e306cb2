SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    data_estorno::VARCHAR, estorno_id, motivo_estorno, origem_solicitacao, status_estorno,
    transacao_id, valor_estorno::VARCHAR
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(valor_estorno AS DECIMAL(18, 2)) AS valor_estorno,
        try_cast(data_estorno AS TIMESTAMP) AS data_estorno
    )
    FROM judged_estornos
    WHERE _quarantine_reason = ''
)
