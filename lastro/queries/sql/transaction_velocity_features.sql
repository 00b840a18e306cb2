SELECT transacao_id, conta_id, data_transacao,
       count(*) OVER day_before AS quantidade_24h,
       count(*) FILTER (status_transacao = 'NEGADA') OVER day_before AS negadas_24h,
       coalesce(sum(valor) OVER day_before, 0)::DECIMAL(28, 2) AS valor_24h,
       max(data_transacao) OVER ever_before AS data_anterior
FROM silver_transacoes
WINDOW day_before AS (
    PARTITION BY conta_id ORDER BY data_transacao
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
), ever_before AS (
    PARTITION BY conta_id ORDER BY data_transacao
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
