SELECT entidade AS _entity_name, day AS _processing_date, batch AS _batch_id,
       count(*) AS quantidade_registros, count(DISTINCT file_path) AS quantidade_arquivos,
       count(nullif(fields[list_position(header, optional[-1])], '')) AS registros_v2
FROM batch_fields
JOIN declared_columns USING (entidade)
WHERE record > 0
GROUP BY ALL
