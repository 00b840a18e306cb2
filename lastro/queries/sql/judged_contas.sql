SELECT *, concat_ws(' | ',
    if(coalesce(trim(conta_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:conta_id', NULL),
    if(coalesce(trim(cliente_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:cliente_id', NULL),
    if(coalesce(trim(tipo_conta, ' '), '') = '', 'CAMPO_OBRIGATORIO:tipo_conta', NULL),
    if(coalesce(trim(saldo, ' '), '') = '', 'CAMPO_OBRIGATORIO:saldo', NULL),
    if(coalesce(trim(status_conta, ' '), '') = '', 'CAMPO_OBRIGATORIO:status_conta', NULL),
    if(coalesce(trim(data_abertura, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_abertura', NULL),
    if(coalesce(trim(data_atualizacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_atualizacao', NULL),
    if(coalesce(trim(operacao_cdc, ' '), '') = '', 'CAMPO_OBRIGATORIO:operacao_cdc', NULL),
    if(saldo IS NOT NULL AND try_cast(saldo AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:saldo', NULL),
    if(limite_credito IS NOT NULL AND try_cast(limite_credito AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:limite_credito', NULL),
    if(data_abertura IS NOT NULL AND try_cast(data_abertura AS DATE) IS NULL,
       'DATA_INVALIDA:data_abertura', NULL),
    if(data_atualizacao IS NOT NULL AND try_cast(data_atualizacao AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_atualizacao', NULL),
    if(tipo_conta NOT IN ('CONTA_CORRENTE', 'CONTA_POUPANCA', 'CONTA_PAGAMENTO'),
       'DOMINIO_INVALIDO:tipo_conta', NULL),
    if(status_conta NOT IN ('ATIVA', 'BLOQUEADA', 'ENCERRADA'),
       'DOMINIO_INVALIDO:status_conta', NULL),
    if(operacao_cdc NOT IN ('I', 'U', 'D'),
       'DOMINIO_INVALIDO:operacao_cdc', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        conta_id, cliente_id, tipo_conta, agencia, saldo, limite_credito, status_conta,
        data_abertura, data_atualizacao, operacao_cdc, modalidade_atendimento
    ]], '||')) AS _record_payload_hash
    FROM contas_cdc
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
