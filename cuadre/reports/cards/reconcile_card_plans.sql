WITH agreed AS (
    SELECT nro_tarjeta, nro_transaccion,
        count(DISTINCT (total_cuotas_transaccion, monto_total_transaccion)) AS wordings,
        any_value(total_cuotas_transaccion) AS length, any_value(monto_total_transaccion) AS amount
    FROM transaccion
    GROUP BY ALL
), paid AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, sum(coalesce(monto_pagado, 0)) AS received
    FROM (SELECT DISTINCT * FROM pago)
    WHERE fecha_pago <= DATE '2025-07-15'
    GROUP BY ALL
), plans AS (
    SELECT nro_tarjeta, nro_transaccion, count(*) AS n,
        list(nro_cuota ORDER BY nro_cuota) = range(1, count(*) + 1) AS gapless,
        sum(valor_cuota) AS planned, sum(received) AS placed,
        sum(greatest(valor_cuota - coalesce(received, 0), 0)) AS unpaid
    FROM (SELECT DISTINCT * FROM cuota)
    LEFT JOIN paid USING (nro_tarjeta, nro_transaccion, nro_cuota)
    GROUP BY nro_tarjeta, nro_transaccion
), strays AS (
    SELECT nro_tarjeta, nro_transaccion, sum(received) AS unplaced
    FROM paid
    ANTI JOIN cuota USING (nro_tarjeta, nro_transaccion, nro_cuota)
    GROUP BY ALL
)
SELECT nro_tarjeta, nro_transaccion,
    if(wordings = 1, length, NULL) AS instalments_agreed,
    if(wordings = 1, amount, NULL) AS amount_agreed,
    coalesce(n, 0) AS instalments_planned, coalesce(planned, 0)::BIGINT AS amount_planned,
    coalesce(placed, 0)::BIGINT AS amount_paid, coalesce(unpaid, 0)::BIGINT AS amount_open,
    coalesce(unplaced, 0)::BIGINT AS amount_unplaced,
    CASE
        WHEN wordings IS NULL THEN 'no_transaction'
        WHEN wordings > 1 THEN 'conflicting_terms'
        WHEN n IS NULL AND length > 0 THEN 'no_plan'
        WHEN instalments_planned != length OR NOT gapless THEN 'wrong_instalments'
        WHEN abs(coalesce(planned, 0) - amount) > instalments_planned THEN 'wrong_amount'
        WHEN unplaced IS NOT NULL THEN 'unplaced_payments'
        ELSE 'sound'
    END AS finding
FROM agreed
FULL JOIN plans USING (nro_tarjeta, nro_transaccion)
FULL JOIN strays USING (nro_tarjeta, nro_transaccion)
