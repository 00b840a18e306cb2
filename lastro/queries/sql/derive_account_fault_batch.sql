SELECT if(defect = 0, NULL, conta_id) AS conta_id,
       if(defect = 1, 'CLI_INEXISTENTE', cliente_id) AS cliente_id,
       if(defect = 2, 'TIPO_INVALIDO', tipo_conta) AS tipo_conta, agencia,
       if(defect = 3, 'VALOR_INVALIDO', saldo::VARCHAR) AS saldo,
       limite_credito::VARCHAR AS limite_credito,
       if(defect = 4, 'STATUS_INVALIDO', status_conta) AS status_conta,
       data_abertura::VARCHAR AS data_abertura,
       if(r < 20, '2026-06-01 10:00:00', strftime(data_atualizacao, '%Y-%m-%d %H:%M:%S'))
           AS data_atualizacao,
       if(defect = 5, 'X', operacao_cdc) AS operacao_cdc,
       if(r >= 60, ['DIGITAL', 'AGENCIA', 'HIBRIDO'][p % 3 + 1], NULL) AS modalidade_atendimento,
       unnest(CASE WHEN r < 20 THEN ['ATRASADO'] WHEN r < 30 THEN ['DUPLICADO', 'DUPLICADO']
                   WHEN r < 60 THEN ['INVALIDO'] ELSE ['EVOLUIDO'] END) AS cenario
FROM (
    SELECT *, row_number() OVER (ORDER BY conta_id) - 1 AS p, p % 1000 AS r,
           if(r BETWEEN 30 AND 59, p % 6, NULL) AS defect
    FROM silver_contas
    WHERE registro_atual AND NOT registro_excluido
)
WHERE r < 360
