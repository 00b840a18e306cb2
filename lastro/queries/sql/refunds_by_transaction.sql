SELECT transacao_id, count(*) AS quantidade_estornos, max(data_estorno) AS ultima_data_estorno,
       first(motivo_estorno ORDER BY data_estorno, estorno_id) AS motivo_estorno,
       true AS possui_estorno
FROM silver_estornos
GROUP BY transacao_id
