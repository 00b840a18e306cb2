SELECT 'RSK_' || transacao_id AS evento_risco_id, transacao_id,
       ['VALOR_ATIPICO', 'LOCALIZACAO_SUSPEITA', 'MULTIPLAS_TENTATIVAS', 'DISPOSITIVO_NOVO',
        'POSSIVEL_FRAUDE'][1 + ('0x' || sha256('42/event||' || transacao_id)[:15])::BIGINT % 5]
           AS tipo_evento,
       (('0x' || sha256('42/score||' || transacao_id)[:15])::BIGINT % 10001 * 0.0001)
           ::DECIMAL(10, 4) AS score_risco,
       CASE WHEN score_risco >= 0.75 THEN 'ALTO' WHEN score_risco >= 0.4 THEN 'MEDIO'
            ELSE 'BAIXO' END AS nivel_risco,
       data_transacao + to_seconds(
           1 + ('0x' || sha256('42/detection||' || transacao_id)[:15])::BIGINT % 120
       ) AS data_evento,
       NULL::VARCHAR AS modelo_risco_versao
FROM silver_transacoes
WHERE ('0x' || sha256('42/risk||' || transacao_id)[:15])::BIGINT % 1000 < 40
