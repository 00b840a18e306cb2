SELECT _source_file, _row_number, transacao_id, concat_ws('; ',
    if(regexp_matches(transacao_id, '\S'), NULL, 'campo_obrigatorio_nulo:transacao_id'),
    if(regexp_matches(conta_id, '\S'), NULL, 'campo_obrigatorio_nulo:conta_id'),
    if(regexp_matches(tipo_transacao, '\S'), NULL, 'campo_obrigatorio_nulo:tipo_transacao'),
    if(regexp_matches(valor, '\S'), NULL, 'campo_obrigatorio_nulo:valor'),
    if(regexp_matches(moeda, '\S'), NULL, 'campo_obrigatorio_nulo:moeda'),
    if(regexp_matches(status_transacao, '\S'), NULL, 'campo_obrigatorio_nulo:status_transacao'),
    if(regexp_matches(data_hora_transacao, '\S'), NULL,
       'campo_obrigatorio_nulo:data_hora_transacao'),
    if(tipo_transacao NOT IN ('PIX', 'TED', 'CARTAO', 'BOLETO', 'SAQUE'),
       'dominio_invalido:tipo_transacao', NULL),
    if(status_transacao NOT IN ('APROVADA', 'NEGADA', 'PENDENTE'),
       'dominio_invalido:status_transacao', NULL),
    if(moeda <> 'BRL', 'dominio_invalido:moeda', NULL),
    if(row_number() OVER same_id > 1, 'duplicidade:transacao_id', NULL),
    if(conta_id IS NOT NULL AND account IS NULL, 'tipo_numerico_invalido:conta_id', NULL),
    if(account < 1, 'valor_abaixo_minimo:conta_id', NULL),
    if(valor IS NOT NULL AND amount IS NULL, 'tipo_numerico_invalido:valor', NULL),
    if(amount < 0.01, 'valor_abaixo_minimo:valor', NULL),
    if(data_hora_transacao IS NOT NULL AND try_cast(data_hora_transacao AS TIMESTAMP) IS NULL,
       'data_invalida:data_hora_transacao', NULL),
    if(data_processamento IS NOT NULL AND try_cast(data_processamento AS TIMESTAMP) IS NULL,
       'data_invalida:data_processamento', NULL)
) AS _validation_errors, _validation_errors = '' AS _is_valid
FROM (
    SELECT *, try_cast(conta_id AS DOUBLE) AS account, try_cast(valor AS DOUBLE) AS amount
    FROM transacoes_ext
)
WINDOW same_id AS (PARTITION BY _source_batch, transacao_id ORDER BY _source_file, _row_number)
