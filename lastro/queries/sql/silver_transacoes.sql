SELECT * EXCLUDE (conta_valida, cartao_valido, delay),
       sign(delay) * ((abs(delay) + 18) // 36) / 100 AS atraso_ingestao_horas,
       delay >= 24 * 3600 + 18 AS late_arrival
FROM (
    SELECT *, date_diff('second', date_trunc('second', data_transacao),
                        date_trunc('second', data_ingestao_origem)) AS delay
    FROM checked_transacoes
)
WHERE conta_valida AND cartao_valido
