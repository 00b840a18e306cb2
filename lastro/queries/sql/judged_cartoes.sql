SELECT *, concat_ws(' | ',
    if(coalesce(trim(cartao_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:cartao_id', NULL),
    if(coalesce(trim(conta_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:conta_id', NULL),
    if(coalesce(trim(tipo_cartao, ' '), '') = '', 'CAMPO_OBRIGATORIO:tipo_cartao', NULL),
    if(coalesce(trim(bandeira, ' '), '') = '', 'CAMPO_OBRIGATORIO:bandeira', NULL),
    if(coalesce(trim(limite_cartao, ' '), '') = '', 'CAMPO_OBRIGATORIO:limite_cartao', NULL),
    if(coalesce(trim(status_cartao, ' '), '') = '', 'CAMPO_OBRIGATORIO:status_cartao', NULL),
    if(coalesce(trim(data_emissao, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_emissao', NULL),
    if(coalesce(trim(data_atualizacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_atualizacao', NULL),
    if(coalesce(trim(operacao_cdc, ' '), '') = '', 'CAMPO_OBRIGATORIO:operacao_cdc', NULL),
    if(limite_cartao IS NOT NULL AND try_cast(limite_cartao AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:limite_cartao', NULL),
    if(data_emissao IS NOT NULL AND try_cast(data_emissao AS DATE) IS NULL,
       'DATA_INVALIDA:data_emissao', NULL),
    if(data_atualizacao IS NOT NULL AND try_cast(data_atualizacao AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_atualizacao', NULL),
    if(tipo_cartao NOT IN ('CREDITO', 'DEBITO', 'MULTIPLO'),
       'DOMINIO_INVALIDO:tipo_cartao', NULL),
    if(bandeira NOT IN ('VISA', 'MASTERCARD', 'ELO'),
       'DOMINIO_INVALIDO:bandeira', NULL),
    if(status_cartao NOT IN ('ATIVO', 'BLOQUEADO', 'CANCELADO'),
       'DOMINIO_INVALIDO:status_cartao', NULL),
    if(operacao_cdc NOT IN ('I', 'U', 'D'),
       'DOMINIO_INVALIDO:operacao_cdc', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        cartao_id, conta_id, tipo_cartao, bandeira, limite_cartao, status_cartao, data_emissao,
        data_atualizacao, operacao_cdc, cartao_virtual
    ]], '||')) AS _record_payload_hash
    FROM cartoes_cdc
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
