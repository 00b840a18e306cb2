SELECT transacao_id, conta_id,
       if(tipo_transacao = 'COMPRA_CARTAO', cards[1 + card % len(cards)], NULL) AS cartao_id,
       tipo_transacao, ((500 + cents % 1500000) * 0.01)::DECIMAL(18, 2) AS valor,
       CASE WHEN status % 100 < 92 THEN 'APROVADA' WHEN status % 100 < 98 THEN 'NEGADA'
            ELSE 'PENDENTE' END AS status_transacao,
       TIMESTAMP '2026-07-21' + to_seconds(time % 86400) AS data_transacao,
       merchants[1 + merchant % len(merchants)] AS estabelecimento_id,
       data_transacao + to_seconds(delay % 10800) AS data_ingestao_origem,
       ['APP', 'INTERNET_BANKING', 'ATM', 'AGENCIA'][1 + channel % 4] AS canal_transacao
FROM (
    SELECT *,
           ('0x' || sha256('42/type||' || transacao_id)[:15])::BIGINT AS type,
           ('0x' || sha256('42/card||' || transacao_id)[:15])::BIGINT AS card,
           ('0x' || sha256('42/cents||' || transacao_id)[:15])::BIGINT AS cents,
           ('0x' || sha256('42/status||' || transacao_id)[:15])::BIGINT AS status,
           ('0x' || sha256('42/time||' || transacao_id)[:15])::BIGINT AS time,
           ('0x' || sha256('42/delay||' || transacao_id)[:15])::BIGINT AS delay,
           ('0x' || sha256('42/merchant||' || transacao_id)[:15])::BIGINT AS merchant,
           (SELECT list(estabelecimento_id ORDER BY estabelecimento_id)
            FROM gold_dim_estabelecimento) AS merchants,
           ('0x' || sha256('42/channel||' || transacao_id)[:15])::BIGINT AS channel,
           ['PIX', 'TED', 'DOC', 'COMPRA_CARTAO', 'SAQUE', 'PAGAMENTO_BOLETO'][1 + type % 6]
               AS tipo_transacao
    FROM (
        SELECT conta_id, 'TRX_' || conta_id || '_20260721_' || unnest([1, 2]) AS transacao_id
        FROM gold_dim_conta
    )
)
LEFT JOIN (
    SELECT conta_id, list(cartao_id ORDER BY cartao_id) AS cards FROM gold_dim_cartao GROUP BY ALL
) USING (conta_id)
