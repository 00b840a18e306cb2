-- The lines that aren't blank, split into fields. The header is record 0 of its file.
SELECT *, first(fields) OVER lines AS header, row_number() OVER lines - 1 AS record
FROM (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field) FOR field IN
               regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)] AS fields
    FROM batch_lines
    WHERE regexp_matches(line_text, '[^\x00-\x20]')
)
WINDOW lines AS (PARTITION BY file_path ORDER BY line_no)
