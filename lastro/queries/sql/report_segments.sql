SELECT segmento_cliente, n AS quantidade_clientes, means[1] AS saldo_medio,
       means[2] AS limite_credito_medio, means[3] AS movimentacao_media_cliente,
       means[4] AS ticket_medio
FROM (
    SELECT *, [(((2000000 * total)::HUGEINT + 10000 * n * sign(total)) // (20000 * n)) / 100
               FOR total IN totals] AS means
    FROM (
        SELECT segmento_cliente, count(*) AS n,
               [sum(saldo_total::DECIMAL(30, 6)), sum(limite_credito_total::DECIMAL(30, 6)),
                sum(valor_total_transacionado::DECIMAL(30, 6)), sum(ticket_medio)] AS totals
        FROM exact_client_features GROUP BY ALL
    )
)
