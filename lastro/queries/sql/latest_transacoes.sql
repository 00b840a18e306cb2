SELECT * EXCLUDE (_source_file)
FROM typed_transacoes
QUALIFY row_number() OVER (
    PARTITION BY transacao_id
    ORDER BY data_transacao DESC, _processing_date DESC, _batch_id DESC, _record_hash DESC
) = 1
