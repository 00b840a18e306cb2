SELECT t.transacao_id, t.conta_id, t.data_transacao, t.valor, a.versao_registro AS versao_conta,
       a.status_conta, a.saldo, a.registro_excluido AS conta_excluida, a.cliente_id,
       c.versao_registro AS versao_cliente, c.uf, c.status_cliente
FROM silver_transacoes AS t
LEFT JOIN silver_contas AS a
    ON a.conta_id = t.conta_id
    AND t.data_transacao BETWEEN a.vigencia_inicio AND coalesce(a.vigencia_fim, 'infinity')
LEFT JOIN silver_clientes AS c
    ON c.cliente_id = a.cliente_id
    AND t.data_transacao BETWEEN c.vigencia_inicio AND coalesce(c.vigencia_fim, 'infinity')
