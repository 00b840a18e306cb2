SELECT * EXCLUDE (score), _validation_errors = '' AS _is_valid,
       CASE WHEN _validation_errors <> '' THEN NULL
            WHEN score >= 75 THEN 'ALTO' WHEN score >= 40 THEN 'MEDIO' ELSE 'BAIXO' END
           AS nivel_calculado
FROM (
    SELECT _source_file, _row_number, evento_risco_id, score, concat_ws('; ',
        if(regexp_matches(evento_risco_id, '\S'), NULL, 'campo_obrigatorio_nulo:evento_risco_id'),
        if(regexp_matches(transacao_id, '\S'), NULL, 'campo_obrigatorio_nulo:transacao_id'),
        if(regexp_matches(score_risco, '\S'), NULL, 'campo_obrigatorio_nulo:score_risco'),
        if(regexp_matches(nivel_risco, '\S'), NULL, 'campo_obrigatorio_nulo:nivel_risco'),
        if(regexp_matches(decisao, '\S'), NULL, 'campo_obrigatorio_nulo:decisao'),
        if(regexp_matches(data_hora_evento, '\S'), NULL, 'campo_obrigatorio_nulo:data_hora_evento'),
        if(nivel_risco NOT IN ('BAIXO', 'MEDIO', 'ALTO'), 'dominio_invalido:nivel_risco', NULL),
        if(decisao NOT IN ('APROVAR', 'REVISAR', 'BLOQUEAR'), 'dominio_invalido:decisao', NULL),
        if(row_number() OVER same_id > 1, 'duplicidade:evento_risco_id', NULL),
        if(score_risco IS NOT NULL AND score IS NULL, 'tipo_numerico_invalido:score_risco', NULL),
        if(score < 0, 'valor_abaixo_minimo:score_risco', NULL),
        if(score > 100, 'valor_acima_maximo:score_risco', NULL),
        if(data_hora_evento IS NOT NULL AND try_cast(data_hora_evento AS TIMESTAMP) IS NULL,
           'data_invalida:data_hora_evento', NULL)
    ) AS _validation_errors
    FROM (SELECT *, try_cast(score_risco AS DOUBLE) AS score FROM eventos_risco_ext)
    WINDOW same_id AS (
        PARTITION BY _source_batch, evento_risco_id ORDER BY _source_file, _row_number
    )
)
