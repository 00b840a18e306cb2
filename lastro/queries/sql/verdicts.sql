SELECT 'clientes_cdc' AS entidade, _batch_id, _quarantine_reason FROM judged_clientes
UNION ALL
SELECT 'contas_cdc' AS entidade, _batch_id, _quarantine_reason FROM judged_contas
UNION ALL
SELECT 'cartoes_cdc' AS entidade, _batch_id, _quarantine_reason FROM judged_cartoes
UNION ALL
SELECT 'transacoes' AS entidade, _batch_id, _quarantine_reason FROM judged_transacoes
UNION ALL
SELECT 'eventos_risco' AS entidade, _batch_id, _quarantine_reason FROM judged_eventos_risco
UNION ALL
SELECT 'estornos' AS entidade, _batch_id, _quarantine_reason FROM judged_estornos
