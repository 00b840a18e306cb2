SELECT * EXCLUDE (_source_file), _source_file,
       if(canal_transacao IS NULL, 'v1', 'v2') AS _bronze_schema_version,
       'bronze_transacoes' AS _bronze_table_name
FROM typed_transacoes
