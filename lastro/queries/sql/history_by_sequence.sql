SELECT cliente_id, coalesce(cdc_operation, 'I') AS operacao, email, segmento, status_cliente,
       started AS vigencia_inicio,
       lead(started) OVER versions - INTERVAL 1 MICROSECOND AS vigencia_fim,
       lead(started) OVER versions IS NULL AS registro_atual,
       operacao = 'D' AS registro_excluido,
       (row_number() OVER versions)::INTEGER AS versao_registro
FROM (
    SELECT *, try_cast(coalesce(cdc_event_at, updated_at) AS TIMESTAMP) AS started
    FROM clientes_ext
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id, cpf, nome, data_nascimento, email, telefone, cidade, estado,
                     segmento, status_cliente, data_cadastro, updated_at, cdc_operation,
                     cdc_sequence, cdc_event_at, source_batch, canal_preferencial,
                     consentimento_lgpd
        ORDER BY _source_file, _row_number
    ) = 1
)
WHERE trim(cliente_id, ' ') <> '' AND started IS NOT NULL
WINDOW versions AS (
    PARTITION BY cliente_id
    ORDER BY started, try_cast(cdc_sequence AS DOUBLE) NULLS FIRST, _source_file, _row_number
)
