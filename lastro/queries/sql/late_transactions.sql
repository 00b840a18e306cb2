SELECT transacao_id, data_transacao, data_ingestao_origem, atraso_ingestao_horas, late_arrival,
       _batch_id
FROM silver_transacoes
WHERE late_arrival
