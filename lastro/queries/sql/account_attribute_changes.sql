SELECT conta_id, versao_registro, pair[1] AS coluna, vigencia_inicio, operacao_cdc,
       pair[2] AS valor_anterior, pair[3] AS valor_novo
FROM (
    SELECT n.conta_id, n.versao_registro, n.vigencia_inicio, n.operacao_cdc, unnest([
        ['cliente_id', o.cliente_id::VARCHAR, n.cliente_id::VARCHAR],
        ['tipo_conta', o.tipo_conta::VARCHAR, n.tipo_conta::VARCHAR],
        ['agencia', o.agencia::VARCHAR, n.agencia::VARCHAR],
        ['saldo', o.saldo::VARCHAR, n.saldo::VARCHAR],
        ['limite_credito', o.limite_credito::VARCHAR, n.limite_credito::VARCHAR],
        ['status_conta', o.status_conta::VARCHAR, n.status_conta::VARCHAR],
        ['data_abertura', o.data_abertura::VARCHAR, n.data_abertura::VARCHAR],
        ['modalidade_atendimento',
         o.modalidade_atendimento::VARCHAR, n.modalidade_atendimento::VARCHAR]
    ]) AS pair
    FROM silver_contas AS n
    JOIN silver_contas AS o
        ON o.conta_id = n.conta_id AND o.versao_registro = n.versao_registro - 1
)
WHERE pair[2] IS DISTINCT FROM pair[3]
