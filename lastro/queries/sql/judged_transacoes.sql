SELECT *, concat_ws(' | ',
    if(coalesce(trim(transacao_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:transacao_id', NULL),
    if(coalesce(trim(conta_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:conta_id', NULL),
    if(coalesce(trim(tipo_transacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:tipo_transacao', NULL),
    if(coalesce(trim(valor, ' '), '') = '', 'CAMPO_OBRIGATORIO:valor', NULL),
    if(coalesce(trim(status_transacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:status_transacao', NULL),
    if(coalesce(trim(data_transacao, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_transacao', NULL),
    if(coalesce(trim(data_ingestao_origem, ' '), '') = '',
       'CAMPO_OBRIGATORIO:data_ingestao_origem', NULL),
    if(valor IS NOT NULL AND try_cast(valor AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:valor', NULL),
    if(data_transacao IS NOT NULL AND try_cast(data_transacao AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_transacao', NULL),
    if(data_ingestao_origem IS NOT NULL AND try_cast(data_ingestao_origem AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_ingestao_origem', NULL),
    if(tipo_transacao NOT IN ('PIX', 'TED', 'DOC', 'COMPRA_CARTAO', 'SAQUE', 'PAGAMENTO_BOLETO'),
       'DOMINIO_INVALIDO:tipo_transacao', NULL),
    if(status_transacao NOT IN ('APROVADA', 'NEGADA', 'PENDENTE'),
       'DOMINIO_INVALIDO:status_transacao', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        transacao_id, conta_id, cartao_id, tipo_transacao, valor, status_transacao, data_transacao,
        estabelecimento_id, data_ingestao_origem, canal_transacao
    ]], '||')) AS _record_payload_hash
    FROM transacoes
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
