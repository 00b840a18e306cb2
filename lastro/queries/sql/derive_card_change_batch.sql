SELECT if(op = 'I', cartao_id || '_N', cartao_id) AS cartao_id, conta_id, tipo_cartao, bandeira,
       try_cast(limite_cartao::DECIMAL(28, 2) * if(op = 'U', 1.1, 1.0) AS DECIMAL(18, 2))
           AS limite_cartao,
       CASE op WHEN 'I' THEN 'ATIVO' WHEN 'D' THEN 'CANCELADO' ELSE status_cartao END
           AS status_cartao,
       if(op = 'I', DATE '2026-07-21', data_emissao) AS data_emissao,
       DATE '2026-07-21' + CASE op WHEN 'I' THEN TIME '08:00' WHEN 'U' THEN TIME '11:00'
                                   ELSE TIME '11:30' END AS data_atualizacao,
       op AS operacao_cdc, cartao_virtual,
       row_number() OVER (ORDER BY strpos('IUD', op), place) AS cdc_sequence
FROM (
    SELECT *, row_number() OVER (ORDER BY cartao_id) - 1 AS place,
           CASE WHEN place % 900 < 60 THEN 'U' WHEN place % 900 < 68 THEN 'D'
                WHEN place % 900 < 83 THEN 'I' END AS op
    FROM gold_dim_cartao
)
WHERE op IS NOT NULL
