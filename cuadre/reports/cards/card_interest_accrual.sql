WITH days AS (
    SELECT *, fecha_venc_cuota + unnest(range(1, DATE '2025-07-16' - fecha_venc_cuota))::INT AS day
    FROM (SELECT DISTINCT * FROM cuota)
), shortfalls AS (
    SELECT days.nro_tarjeta, days.nro_transaccion, days.nro_cuota, day,
        any_value(valor_cuota) - coalesce(sum(monto_pagado) FILTER (fecha_pago <= day), 0)
            AS shortfall
    FROM days
    LEFT JOIN (SELECT DISTINCT * FROM pago) USING (nro_tarjeta, nro_transaccion, nro_cuota)
    GROUP BY ALL
)
SELECT nro_tarjeta, date_trunc('month', day)::DATE AS accrual_month,
    count(DISTINCT (nro_transaccion, nro_cuota)) AS instalments, count(*) AS instalment_days,
    ((sum(shortfall) + 500) // 1000)::BIGINT AS interest
FROM shortfalls
WHERE shortfall > 0
GROUP BY ALL
