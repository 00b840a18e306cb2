SELECT _batch_id, coalesce(nullif(_quarantine_reason, ''), 'VALIDO') AS resultado,
       count(*) AS quantidade_registros
FROM judged_transacoes
GROUP BY ALL
