SELECT cliente_id, nome, f.segmento_cliente, f.uf, quantidade_transacoes,
       valor_total_transacionado::DOUBLE AS valor_total_transacionado,
       round(ticket_medio, 2)::DOUBLE AS ticket_medio,
       quantidade_contas, quantidade_cartoes, classificacao_risco_cliente
FROM exact_client_features AS f
JOIN gold_dim_cliente USING (cliente_id)
ORDER BY valor_total_transacionado DESC, cliente_id
LIMIT 20
