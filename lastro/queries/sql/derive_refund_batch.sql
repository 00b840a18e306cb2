SELECT 'ESTO_' || transacao_id AS estorno_id, transacao_id, valor AS valor_estorno,
       ['FRAUDE', 'DUPLICIDADE', 'CLIENTE_NAO_RECONHECE', 'ERRO_OPERACIONAL', 'CANCELAMENTO'][
           1 + ('0x' || sha256('42/reason||' || transacao_id)[:15])::BIGINT % 5
       ] AS motivo_estorno,
       ['SOLICITADO', 'APROVADO', 'NEGADO'][
           1 + ('0x' || sha256('42/outcome||' || transacao_id)[:15])::BIGINT % 3
       ] AS status_estorno,
       least(TIMESTAMP '2026-07-21', data_transacao + INTERVAL 1 DAY + to_seconds(
           ('0x' || sha256('42/wait||' || transacao_id)[:15])::BIGINT % (29 * 86400)
       )) AS data_estorno,
       NULL::VARCHAR AS origem_solicitacao
FROM silver_transacoes
WHERE status_transacao = 'APROVADA' AND valor IS NOT NULL
  AND ('0x' || sha256('42/refund||' || transacao_id)[:15])::BIGINT % 1000 < 20
