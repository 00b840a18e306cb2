SELECT cliente_id, nome, cidade, status_cliente, segmento_cliente, operacao_cdc, data_atualizacao,
       vigencia_inicio, vigencia_fim, registro_atual, registro_excluido, versao_registro, _batch_id
FROM silver_clientes
WHERE cliente_id IN ('CLI_000001', 'CLI_000002', 'CLI_000061')
