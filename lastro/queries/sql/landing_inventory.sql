SELECT *, count(DISTINCT batch_id) OVER entity AS quantidade_lotes,
       min(processing_date) OVER entity AS primeira_data,
       max(processing_date) OVER entity AS ultima_data
FROM (
    SELECT entidade AS entity_name, day AS processing_date, batch AS batch_id,
           array_to_string(parts[1:3], '/') AS batch_path,
           count(DISTINCT file_path) AS quantidade_arquivos,
           sum(strlen(line_text) + 1)::BIGINT AS tamanho_bytes
    FROM batch_lines
    GROUP BY ALL
)
WINDOW entity AS (PARTITION BY entity_name)
