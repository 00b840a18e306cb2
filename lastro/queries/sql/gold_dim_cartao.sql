SELECT sha256('CARTAO||' || cartao_id) AS cartao_sk, cartao_id, conta_sk, conta_id, cliente_sk,
       cliente_id, bandeira, tipo_cartao, status_cartao, data_emissao, limite_cartao, cartao_virtual
FROM silver_cartoes
LEFT JOIN gold_dim_conta USING (conta_id)
WHERE registro_atual AND NOT registro_excluido
