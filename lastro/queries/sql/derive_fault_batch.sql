SELECT if(defect = 0, NULL, transacao_id) AS transacao_id,
       if(defect = 1, 'CTA_INEXISTENTE', conta_id) AS conta_id,
       if(defect = 2, 'CAR_INEXISTENTE', cartao_id) AS cartao_id,
       if(defect = 4, 'TIPO_INVALIDO', tipo_transacao) AS tipo_transacao,
       if(defect = 3, 'VALOR_INVALIDO', valor::VARCHAR) AS valor,
       if(defect = 5, 'STATUS_INVALIDO', status_transacao) AS status_transacao,
       CASE WHEN defect = 6 THEN 'DATA_INVALIDA' WHEN r < 20 THEN '2026-06-01 10:00:00'
            ELSE strftime(data_transacao, '%Y-%m-%d %H:%M:%S') END AS data_transacao,
       estabelecimento_id,
       if(r < 20, '2026-07-22 08:00:00', strftime(data_ingestao_origem, '%Y-%m-%d %H:%M:%S'))
           AS data_ingestao_origem,
       if(r >= 60, ['APP', 'INTERNET_BANKING', 'ATM', 'AGENCIA'][p % 4 + 1], NULL)
           AS canal_transacao,
       unnest(CASE WHEN r < 20 THEN ['ATRASADO'] WHEN r < 30 THEN ['DUPLICADO', 'DUPLICADO']
                   WHEN r < 60 THEN ['INVALIDO'] ELSE ['EVOLUIDO'] END) AS cenario
FROM (
    SELECT *, row_number() OVER (ORDER BY transacao_id) - 1 AS p, p % 1000 AS r,
           if(r BETWEEN 30 AND 59, p % 7, NULL) AS defect
    FROM silver_transacoes
)
WHERE r < 360
