WITH debt AS (
    SELECT numrun, true AS on_card,
        cupo_compra - cupo_disp_compra + cupo_super_avance - cupo_disp_sp_avance AS owed
    FROM tarjeta
    UNION ALL
    SELECT numrun_cli, false, coalesce(total, 0)
    FROM comprobante
    WHERE tipo = 'FACTURA' AND estado = 'EM'
)
SELECT numrun,
    count(*) FILTER (on_card) AS cards,
    sum(if(on_card, owed, 0))::BIGINT AS card_debt,
    count(*) FILTER (NOT on_card) AS open_invoices,
    sum(if(NOT on_card, owed, 0))::BIGINT AS invoice_debt,
    card_debt + invoice_debt AS exposure,
    CASE WHEN credito > 0 THEN exposure / credito END AS credit_use
FROM persona
LEFT JOIN debt USING (numrun)
GROUP BY numrun, credito
