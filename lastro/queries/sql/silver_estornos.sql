SELECT * FROM latest_estornos SEMI JOIN silver_transacoes USING (transacao_id)
