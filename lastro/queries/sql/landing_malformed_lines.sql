SELECT file_path, line_no, entidade, len(header)::INTEGER AS campos_esperados,
       len(fields)::INTEGER AS campos_encontrados, line_text AS _corrupt_record
FROM batch_fields
WHERE len(fields) <> len(header)
