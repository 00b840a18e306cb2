SELECT *, concat_ws(' | ',
    if(coalesce(trim(cliente_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:cliente_id', NULL),
    if(coalesce(trim(cpf, ' '), '') = '', 'CAMPO_OBRIGATORIO:cpf', NULL),
    if(coalesce(trim(nome, ' '), '') = '', 'CAMPO_OBRIGATORIO:nome', NULL),
    if(coalesce(trim(data_nascimento, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_nascimento', NULL),
    if(coalesce(trim(status_cliente, ' '), '') = '', 'CAMPO_OBRIGATORIO:status_cliente', NULL),
    if(coalesce(trim(data_atualizacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_atualizacao', NULL),
    if(coalesce(trim(operacao_cdc, ' '), '') = '', 'CAMPO_OBRIGATORIO:operacao_cdc', NULL),
    if(data_nascimento IS NOT NULL AND try_cast(data_nascimento AS DATE) IS NULL,
       'DATA_INVALIDA:data_nascimento', NULL),
    if(data_atualizacao IS NOT NULL AND try_cast(data_atualizacao AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_atualizacao', NULL),
    if(uf NOT IN ('BA', 'PE', 'CE', 'SP', 'RJ'),
       'DOMINIO_INVALIDO:uf', NULL),
    if(status_cliente NOT IN ('ATIVO', 'INATIVO'),
       'DOMINIO_INVALIDO:status_cliente', NULL),
    if(operacao_cdc NOT IN ('I', 'U', 'D'),
       'DOMINIO_INVALIDO:operacao_cdc', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        cliente_id, cpf, nome, data_nascimento, cidade, uf, status_cliente, data_atualizacao,
        operacao_cdc, segmento_cliente
    ]], '||')) AS _record_payload_hash
    FROM clientes_cdc
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
