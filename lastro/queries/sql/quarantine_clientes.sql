SELECT * FROM judged_clientes WHERE _quarantine_reason <> ''
