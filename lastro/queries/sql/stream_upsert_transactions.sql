SELECT * FROM silver_transacoes
