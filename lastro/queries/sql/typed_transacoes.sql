SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    canal_transacao, cartao_id, conta_id, data_ingestao_origem::VARCHAR, data_transacao::VARCHAR,
    estabelecimento_id, status_transacao, tipo_transacao, transacao_id, valor::VARCHAR
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(valor AS DECIMAL(18, 2)) AS valor,
        try_cast(data_transacao AS TIMESTAMP) AS data_transacao,
        try_cast(data_ingestao_origem AS TIMESTAMP) AS data_ingestao_origem
    )
    FROM judged_transacoes
    WHERE _quarantine_reason = ''
)
