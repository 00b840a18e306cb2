SELECT motivo_estorno, refunded AS quantidade_transacoes_estornadas,
       valor_total_transacionado AS valor_total_estornado, ticket_medio AS ticket_medio_estornado
FROM fact_volumes
WHERE grain = 'reason' AND refunded > 0
