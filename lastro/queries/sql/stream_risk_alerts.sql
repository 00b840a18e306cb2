SELECT DISTINCT evento_risco_id, transacao_id, conta_id, data_transacao, valor, nivel_risco,
       data_evento
FROM typed_transacoes
JOIN typed_eventos_risco USING (transacao_id)
WHERE nivel_risco IN ('ALTO', 'CRITICO')
  AND data_evento BETWEEN data_transacao AND data_transacao + INTERVAL 1 HOUR
