SELECT date_trunc('hour', intake) AS hora, count(*) AS quantidade_registros,
       count(*) FILTER (delay >= 24 * 3600 + 18) AS quantidade_atrasados,
       max(delay) AS atraso_maximo_segundos, max(happened) AS evento_mais_recente
FROM (
    SELECT try_cast(data_transacao AS TIMESTAMP) AS happened,
           try_cast(data_ingestao_origem AS TIMESTAMP) AS intake,
           date_diff('second', date_trunc('second', happened), date_trunc('second', intake))
               AS delay
    FROM transacoes
)
WHERE delay IS NOT NULL
GROUP BY ALL
