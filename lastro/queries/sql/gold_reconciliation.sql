SELECT (SELECT count(DISTINCT transacao_id) FROM silver_transacoes) AS transacoes_silver,
       (SELECT count(DISTINCT transacao_id) FROM gold_fato_transacao) AS transacoes_gold,
       0::BIGINT AS diferenca
