WITH unpaid AS (
    SELECT numrun_cli, coalesce(total, 0) AS owed,
        DATE '2025-07-15' - coalesce(f_vencimiento, fecha) AS days
    FROM comprobante
    WHERE tipo = 'FACTURA' AND estado = 'EM'
)
SELECT numrun_cli, count(*) AS invoices,
    sum(if(days <= 0, owed, 0))::BIGINT AS not_due,
    sum(if(days > 0 AND days <= 30, owed, 0))::BIGINT AS overdue_1_30,
    sum(if(days > 30 AND days <= 90, owed, 0))::BIGINT AS overdue_31_90,
    sum(if(days > 90, owed, 0))::BIGINT AS overdue_over_90,
    sum(if(days IS NULL, owed, 0))::BIGINT AS undated,
    sum(owed)::BIGINT AS open_total
FROM unpaid
GROUP BY numrun_cli
