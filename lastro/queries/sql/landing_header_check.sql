SELECT file_path, entidade, erros, colunas_novas, erros = '' AS compativel, quantidade_registros,
       if(erros = '', 0, quantidade_registros) AS registros_rejeitados
FROM (
    SELECT *,
           coalesce(array_to_string([
               'coluna_ausente:' || name FOR name IN required IF NOT list_contains(header, name)
           ], '; '), '') AS erros,
           coalesce(array_to_string(list_sort(list_distinct([
               name FOR name IN header IF NOT list_contains(required || optional || [''], name)
           ])), '; '), '') AS colunas_novas
    FROM (
        SELECT file_path, entidade, header, max(record) AS quantidade_registros
        FROM batch_fields GROUP BY ALL
    )
    JOIN declared_columns USING (entidade)
)
