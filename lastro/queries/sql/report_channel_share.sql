SELECT canal_transacao, quantidade_transacoes, valor_total_transacionado, ticket_medio,
       (20000 * quantidade_transacoes + sum(quantidade_transacoes) OVER ())
           // (2 * sum(quantidade_transacoes) OVER ()) / 100 AS percentual_transacoes
FROM fact_volumes
WHERE grain = 'channel'
