SELECT *, count(*) AS quantidade_registros
FROM (
    SELECT 'clientes_cdc' AS _entity_name, _batch_id, operacao_cdc FROM typed_clientes
    UNION ALL
    SELECT 'contas_cdc' AS _entity_name, _batch_id, operacao_cdc FROM typed_contas
    UNION ALL
    SELECT 'cartoes_cdc' AS _entity_name, _batch_id, operacao_cdc FROM typed_cartoes
)
GROUP BY ALL
