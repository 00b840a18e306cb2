SELECT *, concat_ws(' | ',
    if(coalesce(trim(evento_risco_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:evento_risco_id', NULL),
    if(coalesce(trim(transacao_id, ' '), '') = '', 'CAMPO_OBRIGATORIO:transacao_id', NULL),
    if(coalesce(trim(tipo_evento, ' '), '') = '', 'CAMPO_OBRIGATORIO:tipo_evento', NULL),
    if(coalesce(trim(score_risco, ' '), '') = '', 'CAMPO_OBRIGATORIO:score_risco', NULL),
    if(coalesce(trim(nivel_risco, ' '), '') = '', 'CAMPO_OBRIGATORIO:nivel_risco', NULL),
    if(coalesce(trim(data_evento, ' '), '') = '', 'CAMPO_OBRIGATORIO:data_evento', NULL),
    if(score_risco IS NOT NULL AND try_cast(score_risco AS DOUBLE) IS NULL,
       'TIPO_NUMERICO_INVALIDO:score_risco', NULL),
    if(data_evento IS NOT NULL AND try_cast(data_evento AS TIMESTAMP) IS NULL,
       'TIMESTAMP_INVALIDO:data_evento', NULL),
    if(tipo_evento NOT IN ('VALOR_ATIPICO', 'LOCALIZACAO_SUSPEITA', 'MULTIPLAS_TENTATIVAS',
           'DISPOSITIVO_NOVO', 'POSSIVEL_FRAUDE'),
       'DOMINIO_INVALIDO:tipo_evento', NULL),
    if(nivel_risco NOT IN ('BAIXO', 'MEDIO', 'ALTO', 'CRITICO'),
       'DOMINIO_INVALIDO:nivel_risco', NULL),
    if(row_number() OVER copies > 1, 'REGISTRO_DUPLICADO', NULL)
) AS _quarantine_reason
FROM (
    SELECT *, sha256(array_to_string([coalesce(v, '<NULL>') FOR v IN [
        evento_risco_id, transacao_id, tipo_evento, score_risco, nivel_risco, data_evento,
        modelo_risco_versao
    ]], '||')) AS _record_payload_hash
    FROM eventos_risco
)
WINDOW copies AS (
    PARTITION BY _batch_id, _record_payload_hash ORDER BY _source_file, _processing_date
)
