SELECT * FROM silver_contas
