SELECT ano_transacao, mes_transacao, quantidade_transacoes, valor_total_transacionado, ticket_medio
FROM fact_volumes
WHERE grain = 'month'
