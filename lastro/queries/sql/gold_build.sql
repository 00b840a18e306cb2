SELECT table_name, quantidade_registros, coalesce(total, 0)::DECIMAL(28, 2) AS total_controle
FROM (
    SELECT 'gold_dim_cliente', count(*), 0::DECIMAL(38, 2) FROM gold_dim_cliente
    UNION ALL
    SELECT 'gold_dim_conta', count(*), sum(saldo) FROM gold_dim_conta
    UNION ALL
    SELECT 'gold_dim_cartao', count(*), sum(limite_cartao) FROM gold_dim_cartao
    UNION ALL
    SELECT 'gold_dim_estabelecimento', count(*), sum(valor_total_transacionado)
    FROM gold_dim_estabelecimento
    UNION ALL
    SELECT 'gold_fato_transacao', count(*), sum(valor) FROM gold_fato_transacao
    UNION ALL
    SELECT 'gold_cliente_mes', count(*), sum(valor_total_transacionado) FROM gold_cliente_mes
    UNION ALL
    SELECT 'gold_indicadores_risco', count(*), sum(quantidade_eventos_risco)::BIGINT
    FROM gold_indicadores_risco
    UNION ALL
    SELECT 'gold_features_cliente', count(*), sum(quantidade_transacoes)::BIGINT
    FROM gold_features_cliente
) AS totals(table_name, quantidade_registros, total)
