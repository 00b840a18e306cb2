SELECT sha256('CONTA||' || conta_id) AS conta_sk, conta_id, cliente_sk, cliente_id, agencia,
       data_abertura, status_conta, tipo_conta, saldo, limite_credito, modalidade_atendimento
FROM silver_contas
LEFT JOIN gold_dim_cliente USING (cliente_id)
WHERE registro_atual AND NOT registro_excluido
