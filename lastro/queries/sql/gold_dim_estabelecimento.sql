SELECT sha256('ESTABELECIMENTO||' || estabelecimento_id) AS estabelecimento_sk, estabelecimento_id,
       min(data_transacao) AS primeira_data_transacao, max(data_transacao) AS ultima_data_transacao,
       count(*) AS quantidade_transacoes, sum(valor)::DECIMAL(28, 2) AS valor_total_transacionado
FROM silver_transacoes
WHERE estabelecimento_id IS NOT NULL
GROUP BY estabelecimento_id
