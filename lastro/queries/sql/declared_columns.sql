SELECT * FROM (VALUES
    ('clientes_cdc',
     ['cliente_id', 'cpf', 'nome', 'data_nascimento', 'status_cliente', 'data_atualizacao',
     'operacao_cdc'],
     ['cidade', 'uf', 'segmento_cliente']),
    ('contas_cdc',
     ['conta_id', 'cliente_id', 'tipo_conta', 'saldo', 'status_conta', 'data_abertura',
     'data_atualizacao', 'operacao_cdc'],
     ['agencia', 'limite_credito', 'modalidade_atendimento']),
    ('cartoes_cdc',
     ['cartao_id', 'conta_id', 'tipo_cartao', 'bandeira', 'limite_cartao', 'status_cartao',
     'data_emissao', 'data_atualizacao', 'operacao_cdc'],
     ['cartao_virtual']),
    ('transacoes',
     ['transacao_id', 'conta_id', 'tipo_transacao', 'valor', 'status_transacao', 'data_transacao',
     'data_ingestao_origem'],
     ['cartao_id', 'estabelecimento_id', 'canal_transacao']),
    ('eventos_risco',
     ['evento_risco_id', 'transacao_id', 'tipo_evento', 'score_risco', 'nivel_risco',
     'data_evento'],
     ['modelo_risco_versao']),
    ('estornos',
     ['estorno_id', 'transacao_id', 'valor_estorno', 'motivo_estorno', 'status_estorno',
     'data_estorno'],
     ['origem_solicitacao'])
) AS declared(entidade, required, optional)
