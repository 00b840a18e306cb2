SELECT *, coalesce((20000 * registros_validos + registros_origem)
                   // nullif(2 * registros_origem, 0), 0) / 100 AS percentual_validos
FROM (
    SELECT 'clientes_cdc' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_clientes
    UNION ALL
    SELECT 'contas_cdc' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_contas
    UNION ALL
    SELECT 'cartoes_cdc' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_cartoes
    UNION ALL
    SELECT 'transacoes' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_transacoes
    UNION ALL
    SELECT 'eventos_risco' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_eventos_risco
    UNION ALL
    SELECT 'estornos' AS entidade, count(*) AS registros_origem,
           count(*) FILTER (_quarantine_reason = '') AS registros_validos,
           count(*) FILTER (_quarantine_reason <> '') AS registros_quarentena
    FROM judged_estornos
)
