SELECT *, 'REFERENCIA_INVALIDA:transacao_id' AS _quarantine_reason
FROM child_events ANTI JOIN silver_transacoes USING (transacao_id)
