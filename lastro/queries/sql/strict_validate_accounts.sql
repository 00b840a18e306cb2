SELECT _source_file, _row_number, conta_id, concat_ws('; ',
    if(regexp_matches(conta_id, '\S'), NULL, 'campo_obrigatorio_nulo:conta_id'),
    if(regexp_matches(cliente_id, '\S'), NULL, 'campo_obrigatorio_nulo:cliente_id'),
    if(regexp_matches(numero_conta, '\S'), NULL, 'campo_obrigatorio_nulo:numero_conta'),
    if(regexp_matches(tipo_conta, '\S'), NULL, 'campo_obrigatorio_nulo:tipo_conta'),
    if(regexp_matches(saldo, '\S'), NULL, 'campo_obrigatorio_nulo:saldo'),
    if(regexp_matches(status_conta, '\S'), NULL, 'campo_obrigatorio_nulo:status_conta'),
    if(tipo_conta NOT IN ('CORRENTE', 'POUPANCA', 'PAGAMENTO'),
       'dominio_invalido:tipo_conta', NULL),
    if(status_conta NOT IN ('ATIVA', 'INATIVA', 'BLOQUEADA', 'ENCERRADA'),
       'dominio_invalido:status_conta', NULL),
    if(row_number() OVER same_id > 1, 'duplicidade:conta_id', NULL),
    if(conta_id IS NOT NULL AND try_cast(conta_id AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:conta_id', NULL),
    if(try_cast(conta_id AS DOUBLE) < 1, 'valor_abaixo_minimo:conta_id', NULL),
    if(cliente_id IS NOT NULL AND try_cast(cliente_id AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:cliente_id', NULL),
    if(try_cast(cliente_id AS DOUBLE) < 1, 'valor_abaixo_minimo:cliente_id', NULL),
    if(saldo IS NOT NULL AND try_cast(saldo AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:saldo', NULL),
    if(limite_credito IS NOT NULL AND try_cast(limite_credito AS DOUBLE) IS NULL,
       'tipo_numerico_invalido:limite_credito', NULL),
    if(try_cast(limite_credito AS DOUBLE) < 0, 'valor_abaixo_minimo:limite_credito', NULL)
) AS _validation_errors, _validation_errors = '' AS _is_valid
FROM contas_ext
WINDOW same_id AS (PARTITION BY _source_batch, conta_id ORDER BY _source_file, _row_number)
