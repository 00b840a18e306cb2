SELECT 'clientes_cdc' AS entidade, _batch_id, _record_hash, segmento_cliente IS NOT NULL AS v2
FROM typed_clientes
UNION ALL
SELECT 'contas_cdc' AS entidade, _batch_id, _record_hash, modalidade_atendimento IS NOT NULL AS v2
FROM typed_contas
UNION ALL
SELECT 'cartoes_cdc' AS entidade, _batch_id, _record_hash, cartao_virtual IS NOT NULL AS v2
FROM typed_cartoes
UNION ALL
SELECT 'transacoes' AS entidade, _batch_id, _record_hash, canal_transacao IS NOT NULL AS v2
FROM typed_transacoes
UNION ALL
SELECT 'eventos_risco' AS entidade, _batch_id, _record_hash, modelo_risco_versao IS NOT NULL AS v2
FROM typed_eventos_risco
UNION ALL
SELECT 'estornos' AS entidade, _batch_id, _record_hash, origem_solicitacao IS NOT NULL AS v2
FROM typed_estornos
