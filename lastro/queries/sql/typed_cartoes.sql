SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    bandeira, cartao_id, cartao_virtual, conta_id, data_atualizacao::VARCHAR, data_emissao::VARCHAR,
    limite_cartao::VARCHAR, operacao_cdc, status_cartao, tipo_cartao
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(limite_cartao AS DECIMAL(18, 2)) AS limite_cartao,
        try_cast(data_emissao AS DATE) AS data_emissao,
        try_cast(data_atualizacao AS TIMESTAMP) AS data_atualizacao
    )
    FROM judged_cartoes
    WHERE _quarantine_reason = ''
)
