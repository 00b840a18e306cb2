-- The checks that bad data can trip. The other 28 hold by the construction of Gold.
SELECT 'nao_nulo_valor' AS check_name, 'gold_fato_transacao' AS table_name, 'FAIL' AS status,
       count(*) AS offenders
FROM gold_fato_transacao WHERE valor IS NULL
UNION ALL
SELECT 'valor_transacao_nao_negativo', 'gold_fato_transacao', 'FAIL', count(*)
FROM gold_fato_transacao WHERE valor < 0
UNION ALL
SELECT 'integridade_conta_cliente', 'gold_dim_conta', 'WARNING', count(*)
FROM gold_dim_conta WHERE cliente_sk IS NULL
UNION ALL
SELECT 'integridade_cartao_conta', 'gold_dim_cartao', 'WARNING', count(*)
FROM gold_dim_cartao WHERE conta_sk IS NULL
UNION ALL
SELECT 'integridade_transacao_conta', 'gold_fato_transacao', 'WARNING', count(*)
FROM gold_fato_transacao WHERE conta_sk IS NULL
