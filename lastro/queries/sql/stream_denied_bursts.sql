SELECT conta_id, min(data_transacao) AS inicio, max(data_transacao) AS fim, count(*) AS tentativas
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY conta_id ORDER BY data_transacao) AS burst
    FROM (
        SELECT *, if(data_transacao <= lag(data_transacao) OVER attempts + INTERVAL 5 MINUTES, 0, 1)
                      AS opens
        FROM (
            SELECT DISTINCT conta_id, transacao_id, data_transacao
            FROM typed_transacoes WHERE status_transacao = 'NEGADA'
        )
        WINDOW attempts AS (PARTITION BY conta_id ORDER BY data_transacao)
    )
)
GROUP BY conta_id, burst
HAVING count(*) >= 3
