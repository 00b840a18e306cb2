SELECT estabelecimento_id, quantidade_transacoes, valor_total_transacionado,
       primeira_data_transacao, ultima_data_transacao
FROM gold_dim_estabelecimento
ORDER BY valor_total_transacionado DESC NULLS LAST, estabelecimento_id
LIMIT 20
