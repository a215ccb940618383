WITH paid AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, count(*) AS received,
        sum(coalesce(monto_pagado, 0))::BIGINT AS amount, max(fecha_pago) AS latest
    FROM (SELECT DISTINCT * FROM pago)
    WHERE fecha_pago <= DATE '2025-07-15'
    GROUP BY ALL
)
SELECT owed.*, coalesce(received, 0) AS payments, amount AS monto_pagado, latest AS fecha_pago,
    1 + (latest > DATE '2025-06-30')::INT + (latest > DATE '2025-07-14')::INT AS last_run
FROM (SELECT DISTINCT * FROM cuota) AS owed
LEFT JOIN paid USING (nro_tarjeta, nro_transaccion, nro_cuota)
