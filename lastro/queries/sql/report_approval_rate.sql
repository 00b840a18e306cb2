SELECT tipo_transacao, quantidade_transacoes, approved AS quantidade_aprovadas,
       quantidade_transacoes - approved AS quantidade_nao_aprovadas,
       (20000 * approved + quantidade_transacoes) // (2 * quantidade_transacoes) / 100
           AS percentual_aprovacao
FROM fact_volumes
WHERE grain = 'type'
