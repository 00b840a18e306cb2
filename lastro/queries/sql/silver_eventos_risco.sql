SELECT * FROM latest_eventos_risco SEMI JOIN silver_transacoes USING (transacao_id)
