SELECT *, concat_ws(' | ',
    if(coalesce(trim(estorno_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:estorno_id', NULL),
    if(coalesce(trim(transacao_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:transacao_id', NULL),
    if(coalesce(trim(valor_estorno, ' '), '') = '', 'CAMPO_OBRIGATORIO:valor_estorno', NULL),
    if(coalesce(trim(motivo_estorno, ' '), '') = '', 'CAMPO_OBRIGATORIO:motivo_estorno', NULL),
    if(coalesce(trim(status_estorno, ' '), '') = '', 'CAMPO_OBRIGATORIO:status_estorno', NULL),
    if(coalesce(trim(data_estorno, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_estorno', NULL),
    if(valor_estorno IS NOT NULL AND try_cast(valor_estorno AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:valor_estorno', NULL),
    if(data_estorno IS NOT NULL AND try_cast(data_estorno AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_estorno', NULL),
    if(motivo_estorno NOT IN ('FRAUDE', 'DUPLICIDADE', 'CLIENTE_NAO_RECONHECE', 'ERRO_OPERACIONAL',
           'CANCELAMENTO'),
       'DOMINIO_INVALIDO:motivo_estorno', NULL),
    if(status_estorno NOT IN ('SOLICITADO', 'APROVADO', 'NEGADO'),
       'DOMINIO_INVALIDO:status_estorno', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        estorno_id, transacao_id, valor_estorno, motivo_estorno, status_estorno, data_estorno,
        origem_solicitacao
    ]], '||')) AS _record_payload_hash
    FROM estornos
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
