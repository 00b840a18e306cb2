SELECT classificacao_risco_cliente, count(*) AS quantidade_clientes,
       sum(quantidade_transacoes)::BIGINT AS quantidade_transacoes,
       sum(quantidade_eventos_risco)::BIGINT AS quantidade_eventos_risco,
       sum(quantidade_transacoes_estornadas)::BIGINT AS quantidade_transacoes_estornadas,
       (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
           AS percentual_clientes
FROM gold_indicadores_risco
GROUP BY classificacao_risco_cliente
