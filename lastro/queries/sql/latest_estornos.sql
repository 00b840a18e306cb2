SELECT * EXCLUDE (_source_file)
FROM typed_estornos
QUALIFY row_number() OVER (
    PARTITION BY estorno_id
    ORDER BY data_estorno DESC, _processing_date DESC, _batch_id DESC, _record_hash DESC
) = 1
