SELECT a.* EXCLUDE (cdc_sequence) REPLACE (c.cliente_id AS cliente_id)
FROM derive_change_batch AS a
JOIN derive_client_change_batch AS c
    ON c.cdc_sequence = 1 + ('0x' || sha256('42/owner||' || conta_id)[:15])::BIGINT
        % (SELECT count(*) FROM derive_client_change_batch WHERE operacao_cdc = 'I')
WHERE a.operacao_cdc = 'I'
