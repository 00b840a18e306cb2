SELECT if(op = 'I', cliente_id || '_N', cliente_id) AS cliente_id, cpf, nome, data_nascimento,
       if(op = 'U', 'Nova ' || coalesce(cidade, uf, 'Cidade'), cidade) AS cidade, uf,
       if(op = 'I', 'ATIVO', status_cliente) AS status_cliente,
       DATE '2026-07-21' + CASE op WHEN 'I' THEN TIME '08:00' WHEN 'U' THEN TIME '09:00'
                                   ELSE TIME '09:30' END AS data_atualizacao,
       op AS operacao_cdc, segmento_cliente,
       row_number() OVER (ORDER BY strpos('IUD', op), place) AS cdc_sequence
FROM (
    SELECT *, row_number() OVER (ORDER BY cliente_id) - 1 AS place,
           CASE WHEN place % 1000 < 60 THEN 'U' WHEN place % 1000 < 70 THEN 'D'
                WHEN place % 1000 < 90 THEN 'I' END AS op
    FROM gold_dim_cliente
)
WHERE op IS NOT NULL
