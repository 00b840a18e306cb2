SELECT transacao_id, conta_id, cartao_id, valor, data_transacao, _batch_id,
       conta_valida, cartao_valido,
       concat_ws(' | ', if(conta_valida, NULL, 'REFERENCIA_INVALIDA:conta_id'),
                 if(cartao_valido, NULL, 'REFERENCIA_INVALIDA:cartao_id')) AS _quarantine_reason
FROM checked_transacoes
WHERE NOT (conta_valida AND cartao_valido)
