SELECT tipo_transacao, quantidade_transacoes, valor_total_transacionado, ticket_medio
FROM fact_volumes
WHERE grain = 'type'
