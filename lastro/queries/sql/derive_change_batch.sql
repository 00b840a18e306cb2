SELECT if(op = 'I', conta_id || '_N', conta_id) AS conta_id, cliente_id, tipo_conta, agencia,
       try_cast(saldo::DECIMAL(28, 2) + if(op = 'U', 500, 0) AS DECIMAL(18, 2)) AS saldo,
       try_cast(limite_credito::DECIMAL(28, 2) + if(op = 'U', 1000, 0) AS DECIMAL(18, 2))
           AS limite_credito,
       CASE op WHEN 'I' THEN 'ATIVA' WHEN 'D' THEN 'ENCERRADA' ELSE status_conta END
           AS status_conta,
       if(op = 'I', DATE '2026-07-21', data_abertura) AS data_abertura,
       DATE '2026-07-21' + CASE op WHEN 'I' THEN TIME '08:00' WHEN 'U' THEN TIME '10:00'
                                   ELSE TIME '10:30' END AS data_atualizacao,
       op AS operacao_cdc, modalidade_atendimento,
       row_number() OVER (ORDER BY strpos('IUD', op), place) AS cdc_sequence
FROM (
    SELECT *, row_number() OVER (ORDER BY conta_id) - 1 AS place,
           CASE WHEN place % 1200 < 100 THEN 'U' WHEN place % 1200 < 110 THEN 'D'
                WHEN place % 1200 < 130 THEN 'I' END AS op
    FROM gold_dim_conta
)
WHERE op IS NOT NULL
