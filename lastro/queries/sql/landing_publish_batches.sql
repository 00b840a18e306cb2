SELECT 'clientes_cdc' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(segmento_cliente) > 0, 10, 9) AS quantidade_colunas,
       sum(length(concat(
           cliente_id, cpf, nome, data_nascimento, cidade, uf, status_cliente, data_atualizacao,
           operacao_cdc, segmento_cliente
       )))::BIGINT AS quantidade_caracteres
FROM clientes_cdc GROUP BY _processing_date, _batch_id
UNION ALL
SELECT 'contas_cdc' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(modalidade_atendimento) > 0, 11, 10) AS quantidade_colunas,
       sum(length(concat(
           conta_id, cliente_id, tipo_conta, agencia, saldo, limite_credito, status_conta,
           data_abertura, data_atualizacao, operacao_cdc, modalidade_atendimento
       )))::BIGINT AS quantidade_caracteres
FROM contas_cdc GROUP BY _processing_date, _batch_id
UNION ALL
SELECT 'cartoes_cdc' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(cartao_virtual) > 0, 10, 9) AS quantidade_colunas,
       sum(length(concat(
           cartao_id, conta_id, tipo_cartao, bandeira, limite_cartao, status_cartao, data_emissao,
           data_atualizacao, operacao_cdc, cartao_virtual
       )))::BIGINT AS quantidade_caracteres
FROM cartoes_cdc GROUP BY _processing_date, _batch_id
UNION ALL
SELECT 'transacoes' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(canal_transacao) > 0, 10, 9) AS quantidade_colunas,
       sum(length(concat(
           transacao_id, conta_id, cartao_id, tipo_transacao, valor, status_transacao,
           data_transacao, estabelecimento_id, data_ingestao_origem, canal_transacao
       )))::BIGINT AS quantidade_caracteres
FROM transacoes GROUP BY _processing_date, _batch_id
UNION ALL
SELECT 'eventos_risco' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(modelo_risco_versao) > 0, 7, 6) AS quantidade_colunas,
       sum(length(concat(
           evento_risco_id, transacao_id, tipo_evento, score_risco, nivel_risco, data_evento,
           modelo_risco_versao
       )))::BIGINT AS quantidade_caracteres
FROM eventos_risco GROUP BY _processing_date, _batch_id
UNION ALL
SELECT 'estornos' AS entidade, _processing_date AS data_processamento, _batch_id AS batch_id,
       count(*) AS quantidade_registros,
       if(count(origem_solicitacao) > 0, 7, 6) AS quantidade_colunas,
       sum(length(concat(
           estorno_id, transacao_id, valor_estorno, motivo_estorno, status_estorno, data_estorno,
           origem_solicitacao
       )))::BIGINT AS quantidade_caracteres
FROM estornos GROUP BY _processing_date, _batch_id
