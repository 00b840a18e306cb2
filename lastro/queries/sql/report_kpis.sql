SELECT quantidade_transacoes, valor_total_transacionado, ticket_medio,
       (SELECT count(DISTINCT cliente_id) FROM gold_fato_transacao) AS clientes_com_movimentacao,
       (SELECT count(DISTINCT conta_id) FROM gold_fato_transacao) AS contas_com_movimentacao,
       (SELECT count(*) FROM gold_dim_estabelecimento) AS estabelecimentos
FROM fact_volumes
WHERE grain = 'all'
