SELECT nivel_risco, quantidade_transacoes, refunded AS quantidade_estornadas,
       (20000 * refunded + quantidade_transacoes) // (2 * quantidade_transacoes) / 100
           AS percentual_estorno,
       valor_total_transacionado
FROM fact_volumes
WHERE grain = 'risk'
