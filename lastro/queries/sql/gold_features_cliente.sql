SELECT * REPLACE (
    saldo_total::DOUBLE AS saldo_total,
    limite_credito_total::DOUBLE AS limite_credito_total,
    limite_cartao_total::DOUBLE AS limite_cartao_total,
    valor_total_transacionado::DOUBLE AS valor_total_transacionado,
    ticket_medio::DOUBLE AS ticket_medio
)
FROM exact_client_features
