SELECT sha256('TRANSACAO||' || transacao_id) AS transacao_sk, transacao_id, a.cliente_sk,
       a.cliente_id, a.conta_sk, t.conta_id, c.cartao_sk, t.cartao_id, estabelecimento_sk,
       estabelecimento_id, data_transacao, data_transacao::DATE AS data_transacao_dia,
       year(data_transacao)::INTEGER AS ano_transacao,
       month(data_transacao)::INTEGER AS mes_transacao,
       valor, tipo_transacao, status_transacao, canal_transacao,
       coalesce(quantidade_eventos_risco, 0) AS quantidade_eventos_risco,
       coalesce(nivel_risco, 'SEM_RISCO') AS nivel_risco, ultima_data_evento_risco,
       coalesce(quantidade_estornos, 0) AS quantidade_estornos,
       coalesce(possui_estorno, false) AS possui_estorno, ultima_data_estorno, motivo_estorno,
       data_ingestao_origem
FROM silver_transacoes AS t
LEFT JOIN gold_dim_conta AS a ON a.conta_id = t.conta_id
LEFT JOIN gold_dim_cartao AS c ON c.cartao_id = t.cartao_id
LEFT JOIN gold_dim_estabelecimento USING (estabelecimento_id)
LEFT JOIN risk_by_transaction USING (transacao_id)
LEFT JOIN refunds_by_transaction USING (transacao_id)
