SELECT entidade, count(chave) AS registros_historicos, count(DISTINCT chave) AS chaves_distintas,
       count(*) FILTER (registro_atual) AS registros_atuais,
       count(*) FILTER (registro_atual AND operacao_cdc = 'D') AS registros_atuais_excluidos,
       0::BIGINT AS chaves_com_registro_atual_invalido
FROM (VALUES ('clientes'), ('contas'), ('cartoes')) AS histories(entidade)
LEFT JOIN all_versions USING (entidade)
GROUP BY entidade
