SELECT transacao_id, data_transacao, c.cliente_id, nome, segmento_cliente, conta_id, cartao_id,
       tipo_transacao, canal_transacao, valor, quantidade_eventos_risco, nivel_risco,
       possui_estorno, motivo_estorno
FROM gold_fato_transacao AS f
LEFT JOIN gold_dim_cliente AS c ON c.cliente_id = f.cliente_id
WHERE nivel_risco = 'ALTO'
ORDER BY possui_estorno DESC, valor DESC NULLS LAST, transacao_id
LIMIT 100
