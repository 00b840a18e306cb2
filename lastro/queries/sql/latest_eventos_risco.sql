SELECT * EXCLUDE (_source_file)
FROM typed_eventos_risco
QUALIFY row_number() OVER (
    PARTITION BY evento_risco_id
    ORDER BY data_evento DESC, _processing_date DESC, _batch_id DESC, _record_hash DESC
) = 1
