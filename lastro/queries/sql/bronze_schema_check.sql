SELECT entidade, coluna, tipo AS tipo_esperado, tipo AS tipo_encontrado, true AS tipo_correto,
       total - typed AS valores_nulos, filled - typed AS valores_perdidos
FROM (
    SELECT 'clientes_cdc', 'data_nascimento', 'date', count(*), count(data_nascimento),
           count(try_cast(data_nascimento AS DATE))
    FROM judged_clientes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'clientes_cdc', 'data_atualizacao', 'timestamp', count(*), count(data_atualizacao),
           count(try_cast(data_atualizacao AS TIMESTAMP))
    FROM judged_clientes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'contas_cdc', 'saldo', 'decimal(18,2)', count(*), count(saldo),
           count(try_cast(saldo AS DECIMAL(18,2)))
    FROM judged_contas WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'contas_cdc', 'limite_credito', 'decimal(18,2)', count(*), count(limite_credito),
           count(try_cast(limite_credito AS DECIMAL(18,2)))
    FROM judged_contas WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'contas_cdc', 'data_abertura', 'date', count(*), count(data_abertura),
           count(try_cast(data_abertura AS DATE))
    FROM judged_contas WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'contas_cdc', 'data_atualizacao', 'timestamp', count(*), count(data_atualizacao),
           count(try_cast(data_atualizacao AS TIMESTAMP))
    FROM judged_contas WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'cartoes_cdc', 'limite_cartao', 'decimal(18,2)', count(*), count(limite_cartao),
           count(try_cast(limite_cartao AS DECIMAL(18,2)))
    FROM judged_cartoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'cartoes_cdc', 'data_emissao', 'date', count(*), count(data_emissao),
           count(try_cast(data_emissao AS DATE))
    FROM judged_cartoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'cartoes_cdc', 'data_atualizacao', 'timestamp', count(*), count(data_atualizacao),
           count(try_cast(data_atualizacao AS TIMESTAMP))
    FROM judged_cartoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'transacoes', 'valor', 'decimal(18,2)', count(*), count(valor),
           count(try_cast(valor AS DECIMAL(18,2)))
    FROM judged_transacoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'transacoes', 'data_transacao', 'timestamp', count(*), count(data_transacao),
           count(try_cast(data_transacao AS TIMESTAMP))
    FROM judged_transacoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'transacoes', 'data_ingestao_origem', 'timestamp', count(*), count(data_ingestao_origem),
           count(try_cast(data_ingestao_origem AS TIMESTAMP))
    FROM judged_transacoes WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'eventos_risco', 'score_risco', 'decimal(10,4)', count(*), count(score_risco),
           count(try_cast(score_risco AS DECIMAL(10,4)))
    FROM judged_eventos_risco WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'eventos_risco', 'data_evento', 'timestamp', count(*), count(data_evento),
           count(try_cast(data_evento AS TIMESTAMP))
    FROM judged_eventos_risco WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'estornos', 'valor_estorno', 'decimal(18,2)', count(*), count(valor_estorno),
           count(try_cast(valor_estorno AS DECIMAL(18,2)))
    FROM judged_estornos WHERE _quarantine_reason = ''
    UNION ALL
    SELECT 'estornos', 'data_estorno', 'timestamp', count(*), count(data_estorno),
           count(try_cast(data_estorno AS TIMESTAMP))
    FROM judged_estornos WHERE _quarantine_reason = ''
) AS counts(entidade, coluna, tipo, total, filled, typed)
