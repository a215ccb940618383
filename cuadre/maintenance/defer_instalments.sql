WITH paid AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, count(*) AS received,
        sum(coalesce(monto_pagado, 0))::BIGINT AS amount, max(fecha_pago) AS latest
    FROM (SELECT DISTINCT * FROM pago)
    WHERE fecha_pago <= DATE '2025-07-15'
    GROUP BY ALL
), ledger AS (
    SELECT *, fecha_venc_cuota AS due, valor_cuota > coalesce(amount, 0) AS is_open
    FROM (SELECT DISTINCT * FROM cuota)
    LEFT JOIN paid USING (nro_tarjeta, nro_transaccion, nro_cuota)
), chosen AS (
    SELECT *, is_open AND due BETWEEN DATE '2025-08-01' AND DATE '2025-09-30'
        AND NOT bool_or(is_open AND DATE '2025-07-15' - due > 30) OVER (PARTITION BY nro_tarjeta)
        AS moves
    FROM ledger
), shifts AS (
    SELECT *, 1 + date_diff(
        'month',
        min(due) FILTER (moves) OVER purchase,
        greatest(max(due) OVER purchase, DATE '2025-09-30')
    ) AS months_later
    FROM chosen
    WINDOW purchase AS (PARTITION BY nro_tarjeta, nro_transaccion)
)
SELECT nro_tarjeta, nro_transaccion, nro_cuota,
    if(moves, (due + to_months(months_later::INT))::DATE, due) AS fecha_venc_cuota, valor_cuota,
    coalesce(received, 0) AS payments, amount AS monto_pagado, latest AS fecha_pago
FROM shifts
