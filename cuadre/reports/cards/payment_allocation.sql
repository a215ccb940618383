WITH owed AS (
    SELECT DISTINCT * FROM cuota
), paid AS (
    SELECT nro_tarjeta, nro_transaccion, nro_cuota, sum(coalesce(monto_pagado, 0)) AS amount
    FROM (SELECT DISTINCT * FROM pago)
    WHERE fecha_pago <= DATE '2025-07-15'
    GROUP BY ALL
), balances AS (
    SELECT owed.*, valor_cuota - coalesce(amount, 0) AS balance
    FROM owed
    LEFT JOIN paid USING (nro_tarjeta, nro_transaccion, nro_cuota)
), credits AS (
    SELECT nro_tarjeta, sum(amount) AS amount
    FROM (
        SELECT nro_tarjeta, -balance AS amount FROM balances WHERE balance < 0
        UNION ALL
        SELECT nro_tarjeta, amount FROM paid ANTI JOIN owed USING (nro_tarjeta, nro_transaccion, nro_cuota)
    )
    GROUP BY ALL
), queue AS (
    SELECT *, greatest(balance, 0) AS debt, coalesce(amount, 0) AS credit,
        sum(greatest(balance, 0)) OVER (
            PARTITION BY nro_tarjeta ORDER BY fecha_venc_cuota, nro_transaccion, nro_cuota
        ) AS debts
    FROM balances
    LEFT JOIN credits USING (nro_tarjeta)
)
SELECT nro_tarjeta, nro_transaccion, nro_cuota, fecha_venc_cuota AS due_date,
    debt::BIGINT AS open_before,
    (least(greatest(credit, 0), debts) - least(greatest(credit, 0), debts - debt))::BIGINT AS allocated,
    open_before - allocated AS open_after,
    if(credit < 0, credit, greatest(credit - debts, 0))::BIGINT AS credit_left
FROM queue
