SELECT entidade, _batch_id, count(*) AS quantidade_registros, count(*) FILTER (v2) AS registros_v2,
       count(DISTINCT _record_hash) AS hashes_distintos,
       min(_record_hash) AS menor_hash, max(_record_hash) AS maior_hash
FROM bronze_hashes
GROUP BY ALL
