WITH calendar AS (
    SELECT nro_tarjeta, last_day(unnest(generate_series(
        date_trunc('month', min(fecha_venc_cuota)), DATE '2025-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM cuota
    GROUP BY nro_tarjeta
), short AS (
    SELECT c.*, month_end, valor_cuota - coalesce(sum(monto_pagado), 0) AS owed
    FROM (SELECT DISTINCT * FROM cuota) AS c
    JOIN calendar ON calendar.nro_tarjeta = c.nro_tarjeta AND fecha_venc_cuota < month_end
    LEFT JOIN (SELECT DISTINCT * FROM pago) AS p ON p.nro_tarjeta = c.nro_tarjeta
        AND p.nro_transaccion = c.nro_transaccion AND p.nro_cuota = c.nro_cuota
        AND fecha_pago <= month_end
    GROUP BY c.nro_tarjeta, c.nro_transaccion, c.nro_cuota, fecha_venc_cuota, valor_cuota, month_end
    HAVING owed > 0
), aged AS (
    SELECT nro_tarjeta, month_end, month_end - min(fecha_venc_cuota) AS days,
        coalesce(sum(owed), 0) AS amount
    FROM calendar
    LEFT JOIN short USING (nro_tarjeta, month_end)
    GROUP BY nro_tarjeta, month_end
), classed AS (
    SELECT *, CASE WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61_90'
        WHEN days > 30 THEN '31_60' WHEN days > 0 THEN '1_30' ELSE 'current' END AS bucket
    FROM aged
)
SELECT present.month_end, coalesce(past.bucket, 'new') AS from_bucket, present.bucket AS to_bucket,
    count(*) AS cards, sum(present.amount)::BIGINT AS amount_overdue,
    count(*) / sum(count(*)) OVER (PARTITION BY present.month_end, past.bucket) AS share
FROM classed AS present
LEFT JOIN classed AS past ON past.nro_tarjeta = present.nro_tarjeta
    AND last_day(past.month_end + 1) = present.month_end
GROUP BY present.month_end, past.bucket, present.bucket
