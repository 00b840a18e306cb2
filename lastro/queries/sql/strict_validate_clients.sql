SELECT _source_file, _row_number, cliente_id, concat_ws('; ',
    if(regexp_matches(cliente_id, '\S'), NULL, 'campo_obrigatorio_nulo:cliente_id'),
    if(regexp_matches(cpf, '\S'), NULL, 'campo_obrigatorio_nulo:cpf'),
    if(regexp_matches(nome, '\S'), NULL, 'campo_obrigatorio_nulo:nome'),
    if(regexp_matches(data_nascimento, '\S'), NULL, 'campo_obrigatorio_nulo:data_nascimento'),
    if(regexp_matches(email, '\S'), NULL, 'campo_obrigatorio_nulo:email'),
    if(regexp_matches(status_cliente, '\S'), NULL, 'campo_obrigatorio_nulo:status_cliente'),
    if(status_cliente NOT IN ('ATIVO', 'INATIVO', 'BLOQUEADO'),
       'dominio_invalido:status_cliente', NULL),
    if(segmento NOT IN ('VAREJO', 'ALTA_RENDA', 'EMPRESARIAL', 'COOPERADO'),
       'dominio_invalido:segmento', NULL),
    if(row_number() OVER same_id > 1, 'duplicidade:cliente_id', NULL),
    if(NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), 'email_invalido', NULL),
    if(data_nascimento IS NOT NULL AND born IS NULL, 'data_invalida:data_nascimento', NULL),
    if(born > DATE '2026-07-21', 'data_nascimento_futura', NULL),
    if(cliente_id IS NOT NULL AND id IS NULL, 'tipo_numerico_invalido:cliente_id', NULL),
    if(id < 1, 'valor_abaixo_minimo:cliente_id', NULL)
) AS _validation_errors, _validation_errors = '' AS _is_valid
FROM (
    SELECT *, try_cast(data_nascimento AS DATE) AS born, try_cast(cliente_id AS DOUBLE) AS id
    FROM clientes_ext
)
WINDOW same_id AS (PARTITION BY _source_batch, cliente_id ORDER BY _source_file, _row_number)
