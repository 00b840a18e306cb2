SELECT cartao_id, versao_registro, pair[1] AS coluna, vigencia_inicio, operacao_cdc,
       pair[2] AS valor_anterior, pair[3] AS valor_novo
FROM (
    SELECT n.cartao_id, n.versao_registro, n.vigencia_inicio, n.operacao_cdc, unnest([
        ['conta_id', o.conta_id::VARCHAR, n.conta_id::VARCHAR],
        ['tipo_cartao', o.tipo_cartao::VARCHAR, n.tipo_cartao::VARCHAR],
        ['bandeira', o.bandeira::VARCHAR, n.bandeira::VARCHAR],
        ['limite_cartao', o.limite_cartao::VARCHAR, n.limite_cartao::VARCHAR],
        ['status_cartao', o.status_cartao::VARCHAR, n.status_cartao::VARCHAR],
        ['data_emissao', o.data_emissao::VARCHAR, n.data_emissao::VARCHAR],
        ['cartao_virtual', o.cartao_virtual::VARCHAR, n.cartao_virtual::VARCHAR]
    ]) AS pair
    FROM silver_cartoes AS n
    JOIN silver_cartoes AS o
        ON o.cartao_id = n.cartao_id AND o.versao_registro = n.versao_registro - 1
)
WHERE pair[2] IS DISTINCT FROM pair[3]
