WITH due AS (
    SELECT c.*, coalesce(sum(monto_pagado), 0) AS paid
    FROM (SELECT DISTINCT * FROM cuota WHERE fecha_venc_cuota < DATE '2025-07-15') AS c
    LEFT JOIN (SELECT DISTINCT * FROM pago WHERE fecha_pago <= DATE '2025-07-15')
        USING (nro_tarjeta, nro_transaccion, nro_cuota)
    GROUP BY ALL
)
SELECT nro_tarjeta, numrun, count(*) AS instalments_due, sum(valor_cuota)::BIGINT AS amount_due,
    sum(paid)::BIGINT AS amount_paid,
    count(*) FILTER (valor_cuota > paid) AS instalments_overdue,
    sum(greatest(valor_cuota - paid, 0))::BIGINT AS amount_overdue,
    max(if(valor_cuota > paid, DATE '2025-07-15' - fecha_venc_cuota, 0))::INTEGER AS days_overdue
FROM due
LEFT JOIN tarjeta USING (nro_tarjeta)
GROUP BY nro_tarjeta, numrun
