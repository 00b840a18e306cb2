SELECT cliente_id, segmento_cliente, status_cliente, uf, quantidade_contas, quantidade_cartoes,
       saldo_total, limite_credito_total, limite_cartao_total
FROM gold_features_cliente
WHERE quantidade_transacoes = 0
