SELECT sha256('CLIENTE||' || cliente_id) AS cliente_sk, cliente_id, cpf, nome, data_nascimento,
       cidade, uf, segmento_cliente, status_cliente
FROM silver_clientes
WHERE registro_atual AND NOT registro_excluido
