SELECT table_name, quantidade_registros, quantidade_colunas
FROM gold_build
JOIN (VALUES
    ('gold_dim_cliente', 10), ('gold_dim_conta', 12), ('gold_dim_cartao', 13),
    ('gold_dim_estabelecimento', 7), ('gold_fato_transacao', 27), ('gold_cliente_mes', 16),
    ('gold_indicadores_risco', 13), ('gold_features_cliente', 21)
) AS widths(table_name, quantidade_colunas) USING (table_name)
