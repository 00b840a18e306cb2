SELECT nullif(fields[list_position(header, 'cliente_id')], '') AS cliente_id,
       nullif(fields[list_position(header, 'nome')], '') AS nome,
       fields[list_position(header, 'segmento_cliente')] AS segmento_cliente,
       batch AS _batch_id, 'v2' AS _schema_version, parts[4] AS _source_file,
       file_path AS _source_file_path
FROM batch_fields
WHERE entidade = 'clientes_cdc' AND record > 0 AND segmento_cliente <> ''
