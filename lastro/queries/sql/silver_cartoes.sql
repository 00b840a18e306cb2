SELECT *,
       data_atualizacao AS vigencia_inicio,
       lead(data_atualizacao) OVER versions - INTERVAL 1 MICROSECOND AS vigencia_fim,
       lead(data_atualizacao) OVER versions IS NULL AS registro_atual,
       operacao_cdc = 'D' AS registro_excluido,
       (row_number() OVER versions)::INTEGER AS versao_registro
FROM (
    SELECT * EXCLUDE (_source_file)
    FROM typed_cartoes
    QUALIFY row_number() OVER (
        PARTITION BY _record_hash ORDER BY _processing_date DESC, _batch_id DESC
    ) = 1
)
WINDOW versions AS (
    PARTITION BY cartao_id ORDER BY data_atualizacao, _processing_date, _batch_id, _record_hash
)
