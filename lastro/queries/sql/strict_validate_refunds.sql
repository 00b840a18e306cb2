SELECT _source_file, _row_number, estorno_id, concat_ws('; ',
    if(regexp_matches(estorno_id, '\S'), NULL, 'campo_obrigatorio_nulo:estorno_id'),
    if(regexp_matches(transacao_id, '\S'), NULL, 'campo_obrigatorio_nulo:transacao_id'),
    if(regexp_matches(valor_estorno, '\S'), NULL, 'campo_obrigatorio_nulo:valor_estorno'),
    if(regexp_matches(motivo_estorno, '\S'), NULL, 'campo_obrigatorio_nulo:motivo_estorno'),
    if(regexp_matches(status_estorno, '\S'), NULL, 'campo_obrigatorio_nulo:status_estorno'),
    if(regexp_matches(data_hora_estorno, '\S'), NULL, 'campo_obrigatorio_nulo:data_hora_estorno'),
    if(status_estorno NOT IN ('SOLICITADO', 'PROCESSADO', 'NEGADO'),
       'dominio_invalido:status_estorno', NULL),
    if(row_number() OVER same_id > 1, 'duplicidade:estorno_id', NULL),
    if(valor_estorno IS NOT NULL AND try_cast(valor_estorno AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:valor_estorno', NULL),
    if(try_cast(valor_estorno AS DOUBLE) < 0.01, 'valor_abaixo_minimo:valor_estorno', NULL),
    if(data_hora_estorno IS NOT NULL AND try_cast(data_hora_estorno AS TIMESTAMP) IS NULL,
       'data_invalida:data_hora_estorno', NULL)
) AS _validation_errors, _validation_errors = '' AS _is_valid
FROM estornos_ext
WINDOW same_id AS (PARTITION BY _source_batch, estorno_id ORDER BY _source_file, _row_number)
