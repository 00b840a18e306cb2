SELECT *, parts[1] AS entidade, try_cast(parts[2][6:] AS DATE) AS day, parts[3][6:] AS batch,
       sum(strlen(line_text) + 1) OVER (PARTITION BY file_path)::BIGINT AS file_size
FROM (SELECT *, string_split(file_path, '/') AS parts FROM landing_lines)
WHERE len(parts) = 4
  AND parts[1] IN (SELECT entidade FROM declared_columns)
  AND regexp_full_match(parts[2], 'data=\d{4}-\d\d-\d\d') AND day IS NOT NULL
  AND parts[3] LIKE 'lote=_%'
  AND parts[4][1] NOT IN ('_', '.')
