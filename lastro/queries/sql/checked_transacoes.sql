SELECT *,
       conta_id IN (SELECT conta_id FROM silver_contas) AS conta_valida,
       cartao_id IS NULL OR cartao_id IN (SELECT cartao_id FROM silver_cartoes) AS cartao_valido
FROM latest_transacoes
