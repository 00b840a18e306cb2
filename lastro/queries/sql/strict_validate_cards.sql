SELECT _source_file, _row_number, cartao_id, concat_ws('; ',
    if(regexp_matches(cartao_id, '\S'), NULL, 'campo_obrigatorio_nulo:cartao_id'),
    if(regexp_matches(conta_id, '\S'), NULL, 'campo_obrigatorio_nulo:conta_id'),
    if(regexp_matches(numero_cartao_mascarado, '\S'), NULL,
       'campo_obrigatorio_nulo:numero_cartao_mascarado'),
    if(regexp_matches(tipo_cartao, '\S'), NULL, 'campo_obrigatorio_nulo:tipo_cartao'),
    if(regexp_matches(limite_total, '\S'), NULL, 'campo_obrigatorio_nulo:limite_total'),
    if(regexp_matches(status_cartao, '\S'), NULL, 'campo_obrigatorio_nulo:status_cartao'),
    if(tipo_cartao NOT IN ('CREDITO', 'DEBITO', 'MULTIPLO'), 'dominio_invalido:tipo_cartao', NULL),
    if(status_cartao NOT IN ('ATIVO', 'BLOQUEADO', 'CANCELADO'),
       'dominio_invalido:status_cartao', NULL),
    if(bandeira NOT IN ('VISA', 'MASTERCARD', 'ELO'), 'dominio_invalido:bandeira', NULL),
    if(row_number() OVER same_id > 1, 'duplicidade:cartao_id', NULL),
    if(cartao_id IS NOT NULL AND try_cast(cartao_id AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:cartao_id', NULL),
    if(try_cast(cartao_id AS DOUBLE) < 1, 'valor_abaixo_minimo:cartao_id', NULL),
    if(conta_id IS NOT NULL AND try_cast(conta_id AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:conta_id', NULL),
    if(try_cast(conta_id AS DOUBLE) < 1, 'valor_abaixo_minimo:conta_id', NULL),
    if(limite_total IS NOT NULL AND try_cast(limite_total AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:limite_total', NULL),
    if(try_cast(limite_total AS DOUBLE) < 0, 'valor_abaixo_minimo:limite_total', NULL),
    if(limite_disponivel IS NOT NULL AND try_cast(limite_disponivel AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:limite_disponivel', NULL),
    if(try_cast(limite_disponivel AS DOUBLE) < 0, 'valor_abaixo_minimo:limite_disponivel', NULL)
) AS _validation_errors, _validation_errors = '' AS _is_valid
FROM cartoes_ext
WINDOW same_id AS (PARTITION BY _source_batch, cartao_id ORDER BY _source_file, _row_number)
