SELECT cliente_id, versao_registro, pair[1] AS coluna, vigencia_inicio, operacao_cdc,
       pair[2] AS valor_anterior, pair[3] AS valor_novo
FROM (
    SELECT n.cliente_id, n.versao_registro, n.vigencia_inicio, n.operacao_cdc, unnest([
        ['cpf', o.cpf::VARCHAR, n.cpf::VARCHAR],
        ['nome', o.nome::VARCHAR, n.nome::VARCHAR],
        ['data_nascimento', o.data_nascimento::VARCHAR, n.data_nascimento::VARCHAR],
        ['cidade', o.cidade::VARCHAR, n.cidade::VARCHAR],
        ['uf', o.uf::VARCHAR, n.uf::VARCHAR],
        ['status_cliente', o.status_cliente::VARCHAR, n.status_cliente::VARCHAR],
        ['segmento_cliente', o.segmento_cliente::VARCHAR, n.segmento_cliente::VARCHAR]
    ]) AS pair
    FROM silver_clientes AS n
    JOIN silver_clientes AS o
        ON o.cliente_id = n.cliente_id AND o.versao_registro = n.versao_registro - 1
)
WHERE pair[2] IS DISTINCT FROM pair[3]
