SELECT data_referencia, tipo_conta, status_conta, count(*) AS quantidade_contas,
       count(*) FILTER (saldo < 0) AS contas_negativas,
       coalesce(sum(saldo), 0)::DECIMAL(28, 2) AS saldo_total,
       coalesce(sum(limite_credito), 0)::DECIMAL(28, 2) AS limite_credito_total
FROM (
    SELECT *
    FROM (
        SELECT *, unnest([last_day(make_date(2026, m, 1)) FOR m IN range(1, 7)]) AS data_referencia
        FROM silver_contas
    )
    WHERE vigencia_inicio::DATE <= data_referencia
    QUALIFY versao_registro = max(versao_registro) OVER (PARTITION BY conta_id, data_referencia)
)
WHERE NOT registro_excluido
GROUP BY ALL
