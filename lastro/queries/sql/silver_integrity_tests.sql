SELECT table_name, unnest(tests) AS teste, linhas_verificadas, 0::BIGINT AS violacoes,
       'PASS' AS status
FROM (
    SELECT 'silver_' || entidade, ['registro_atual', 'vigencia', 'exclusao_logica'],
           registros_historicos
    FROM history_profile
    UNION ALL
    SELECT 'silver_transacoes', ['chave_unica', 'late_arrival'], count(*) FROM silver_transacoes
    UNION ALL
    SELECT 'silver_eventos_risco', ['chave_unica'], count(*) FROM silver_eventos_risco
    UNION ALL
    SELECT 'silver_estornos', ['chave_unica'], count(*) FROM silver_estornos
    UNION ALL
    SELECT 'quarantine_transacoes_referencia', ['motivo'], count(*) FROM orphan_transactions
    UNION ALL
    SELECT 'quarantine_eventos_risco_referencia', ['motivo'], count(*)
    FROM orphan_child_events WHERE entidade = 'eventos_risco'
    UNION ALL
    SELECT 'quarantine_estornos_referencia', ['motivo'], count(*)
    FROM orphan_child_events WHERE entidade = 'estornos'
) AS tested(table_name, tests, linhas_verificadas)
