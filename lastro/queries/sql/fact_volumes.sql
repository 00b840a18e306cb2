-- The volume of the fact as a whole and along each attribute that a report groups it by.
SELECT CASE 0 WHEN grouping(ano_transacao) THEN 'month'
              WHEN grouping(canal_transacao) THEN 'channel'
              WHEN grouping(tipo_transacao) THEN 'type'
              WHEN grouping(motivo_estorno) THEN 'reason'
              WHEN grouping(nivel_risco) THEN 'risk' ELSE 'all' END AS grain,
       ano_transacao, mes_transacao, canal_transacao, tipo_transacao, motivo_estorno, nivel_risco,
       count(*) AS quantidade_transacoes, sum(valor)::DECIMAL(28, 2) AS valor_total_transacionado,
       ((((200 * sum(valor))::HUGEINT + sign(sum(valor)) * count(valor))
         // nullif(2 * count(valor), 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2) AS ticket_medio,
       count(*) FILTER (status_transacao = 'APROVADA') AS approved,
       count(*) FILTER (possui_estorno) AS refunded
FROM gold_fato_transacao
GROUP BY GROUPING SETS (
    (), (ano_transacao, mes_transacao), canal_transacao, tipo_transacao, motivo_estorno, nivel_risco
)
