SELECT nullif(fields[list_position(header, 'transacao_id')], '') AS transacao_id,
       nullif(fields[list_position(header, 'conta_id')], '') AS conta_id,
       nullif(fields[list_position(header, 'cartao_id')], '') AS cartao_id,
       nullif(fields[list_position(header, 'tipo_transacao')], '') AS tipo_transacao,
       nullif(fields[list_position(header, 'valor')], '') AS valor,
       nullif(fields[list_position(header, 'status_transacao')], '') AS status_transacao,
       nullif(fields[list_position(header, 'data_transacao')], '') AS data_transacao,
       nullif(fields[list_position(header, 'estabelecimento_id')], '') AS estabelecimento_id,
       nullif(fields[list_position(header, 'data_ingestao_origem')], '') AS data_ingestao_origem,
       nullif(fields[list_position(header, 'canal_transacao')], '') AS canal_transacao,
       file_path AS _source_file_path, parts[4] AS _source_file, file_size AS _source_file_size,
       record AS _row_number, day AS _processing_date, batch AS _batch_id,
       if(canal_transacao IS NULL, 'v1', 'v2') AS _schema_version
FROM batch_fields
WHERE entidade = 'transacoes' AND record > 0
