SELECT cliente_id, nome, operacao_cdc, vigencia_inicio, vigencia_fim, registro_atual,
       registro_excluido, versao_registro, _batch_id
FROM silver_clientes
WHERE registro_excluido
