WITH owed AS (
    SELECT DISTINCT * FROM cuota
), received AS (
    SELECT DISTINCT * FROM pago WHERE fecha_pago <= DATE '2025-07-15'
), days AS (
    SELECT *, fecha_venc_cuota + unnest(range(1, DATE '2025-07-16' - fecha_venc_cuota))::INT AS day
    FROM owed
), shortfalls AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, day,
        any_value(valor_cuota) - coalesce(sum(monto_pagado) FILTER (fecha_pago <= day), 0)
            AS shortfall
    FROM days
    LEFT JOIN received USING (nro_tarjeta, nro_transaccion, nro_cuota)
    GROUP BY ALL
), charges AS (
    SELECT nro_tarjeta, sum(interest) AS interest
    FROM (
        SELECT nro_tarjeta, (sum(shortfall) + 500) // 1000 AS interest
        FROM shortfalls
        WHERE shortfall > 0
        GROUP BY nro_tarjeta, date_trunc('month', day)
    )
    GROUP BY ALL
), balances AS (
    SELECT nro_tarjeta, fecha_venc_cuota AS due, coalesce(valor_cuota, 0) - coalesce(paid, 0) AS rest,
        due IS NOT NULL AND rest > 0 AS is_open
    FROM owed
    FULL JOIN (
        SELECT nro_tarjeta, nro_transaccion, nro_cuota, sum(monto_pagado) AS paid
        FROM received
        GROUP BY ALL
    ) USING (nro_tarjeta, nro_transaccion, nro_cuota)
)
SELECT nro_tarjeta, count(*) FILTER (is_open) AS open_instalments,
    sum(if(is_open AND due < DATE '2025-07-15', rest, 0))::BIGINT AS amount_overdue,
    sum(if(is_open AND due >= DATE '2025-07-15', rest, 0))::BIGINT AS amount_to_come,
    coalesce(any_value(interest), 0)::BIGINT AS late_interest,
    sum(if(is_open, 0, -rest))::BIGINT AS credit,
    greatest(sum(rest) + late_interest, 0)::BIGINT AS payoff,
    greatest(-sum(rest) - late_interest, 0)::BIGINT AS refund
FROM balances
LEFT JOIN charges USING (nro_tarjeta)
GROUP BY nro_tarjeta
