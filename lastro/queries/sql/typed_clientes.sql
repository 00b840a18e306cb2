SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
    cidade, cliente_id, cpf, data_atualizacao::VARCHAR, data_nascimento::VARCHAR, nome,
    operacao_cdc, segmento_cliente, status_cliente, uf
]], '||')) AS _record_hash
FROM (
    SELECT * EXCLUDE (_record_payload_hash, _quarantine_reason) REPLACE (
        try_cast(data_nascimento AS DATE) AS data_nascimento,
        try_cast(data_atualizacao AS TIMESTAMP) AS data_atualizacao
    )
    FROM judged_clientes
    WHERE _quarantine_reason = ''
)
