SELECT layer, entity_name, batch_id, sum(is_read)::BIGINT AS records_read,
       sum(written)::BIGINT AS records_written, sum(rejected)::BIGINT AS records_rejected
FROM (
    SELECT 'validation', entidade, _batch_id, 1,
           (_quarantine_reason = '')::INTEGER, (_quarantine_reason <> '')::INTEGER
    FROM verdicts
    UNION ALL SELECT 'bronze', entidade, _batch_id, 0, 0, 0 FROM verdicts
    UNION ALL SELECT 'bronze', entidade, _batch_id, 1, 1, 0 FROM bronze_hashes
    UNION ALL SELECT 'silver', entidade, _batch_id, 0, 0, 0 FROM verdicts
    UNION ALL SELECT 'silver', entidade, _batch_id, 1, 0, 0 FROM bronze_hashes
    UNION ALL SELECT 'silver', 'clientes_cdc', _batch_id, 0, 1, 0 FROM silver_clientes
    UNION ALL SELECT 'silver', 'contas_cdc', _batch_id, 0, 1, 0 FROM silver_contas
    UNION ALL SELECT 'silver', 'cartoes_cdc', _batch_id, 0, 1, 0 FROM silver_cartoes
    UNION ALL SELECT 'silver', 'transacoes', _batch_id, 0, 1, 0 FROM silver_transacoes
    UNION ALL SELECT 'silver', 'eventos_risco', _batch_id, 0, 1, 0 FROM silver_eventos_risco
    UNION ALL SELECT 'silver', 'estornos', _batch_id, 0, 1, 0 FROM silver_estornos
    UNION ALL SELECT 'silver', 'transacoes', _batch_id, 0, 0, 1 FROM orphan_transactions
    UNION ALL SELECT 'silver', entidade, _batch_id, 0, 0, 1 FROM orphan_child_events
) AS moved(layer, entity_name, batch_id, is_read, written, rejected)
GROUP BY ALL
