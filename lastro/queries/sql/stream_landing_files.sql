SELECT * EXCLUDE (_source_file, _source_file_size, _row_number) FROM landing_transacoes
