SELECT transacao_id, count(*) AS quantidade_eventos_risco,
       max(data_evento) AS ultima_data_evento_risco,
       CASE WHEN bool_or(e.nivel_risco = 'ALTO') THEN 'ALTO'
            WHEN bool_or(e.nivel_risco = 'MEDIO') THEN 'MEDIO'
            WHEN bool_or(e.nivel_risco = 'BAIXO') THEN 'BAIXO'
            ELSE 'SEM_RISCO' END AS nivel_risco
FROM silver_eventos_risco AS e
GROUP BY transacao_id
