SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    agencia, cliente_id, conta_id, data_abertura::VARCHAR, data_atualizacao::VARCHAR,
    limite_credito::VARCHAR, modalidade_atendimento, operacao_cdc, saldo::VARCHAR, status_conta,
    tipo_conta
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(saldo AS DECIMAL(18, 2)) AS saldo,
        try_cast(limite_credito AS DECIMAL(18, 2)) AS limite_credito,
        try_cast(data_abertura AS DATE) AS data_abertura,
        try_cast(data_atualizacao AS TIMESTAMP) AS data_atualizacao
    )
    FROM judged_contas
    WHERE _quarantine_reason = ''
)
