SELECT * EXCLUDE (cliente_sk, ultima_data_transacao)
FROM gold_features_cliente
WHERE quantidade_transacoes > 0
