SELECT 'clientes' AS entidade, cliente_id AS chave, vigencia_inicio, versao_registro,
       registro_atual, operacao_cdc, _batch_id
FROM silver_clientes
UNION ALL
SELECT 'contas' AS entidade, conta_id AS chave, vigencia_inicio, versao_registro,
       registro_atual, operacao_cdc, _batch_id
FROM silver_contas
UNION ALL
SELECT 'cartoes' AS entidade, cartao_id AS chave, vigencia_inicio, versao_registro,
       registro_atual, operacao_cdc, _batch_id
FROM silver_cartoes
