SELECT 'silver_' || entidade AS table_name, chave, vigencia_inicio, count(*) AS quantidade,
       count(DISTINCT _batch_id) AS quantidade_lotes,
       string_agg(operacao_cdc, ',' ORDER BY versao_registro) AS operacoes
FROM all_versions
GROUP BY ALL
HAVING count(*) > 1
