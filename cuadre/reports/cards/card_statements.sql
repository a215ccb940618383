WITH movement AS (
    SELECT nro_tarjeta, date_trunc('month', fecha_transaccion)::DATE AS statement_month,
        if(cod_tptran_tarjeta IN (102, 103), 0, monto_transaccion) AS bought,
        if(cod_tptran_tarjeta IN (102, 103), monto_transaccion, 0) AS advanced,
        monto_total_transaccion - monto_transaccion AS charged, 0 AS paid
    FROM (SELECT DISTINCT * FROM transaccion)
    UNION ALL
    SELECT nro_tarjeta, date_trunc('month', fecha_pago)::DATE, 0, 0, 0, coalesce(monto_pagado, 0)
    FROM (SELECT DISTINCT * FROM pago)
), calendar AS (
    SELECT nro_tarjeta, unnest(generate_series(
        min(statement_month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS statement_month
    FROM movement
    GROUP BY nro_tarjeta
), monthly AS (
    SELECT nro_tarjeta, statement_month, numrun,
        coalesce(sum(sum(bought + advanced + charged - paid)) OVER (
            PARTITION BY nro_tarjeta ORDER BY statement_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS opening_balance,
        coalesce(sum(bought), 0)::BIGINT AS purchases, coalesce(sum(advanced), 0)::BIGINT AS advances,
        coalesce(sum(charged), 0)::BIGINT AS interest, coalesce(sum(paid), 0)::BIGINT AS payments
    FROM calendar
    JOIN tarjeta USING (nro_tarjeta)
    LEFT JOIN movement USING (nro_tarjeta, statement_month)
    GROUP BY nro_tarjeta, statement_month, numrun
)
SELECT *, opening_balance + purchases + advances + interest - payments AS closing_balance
FROM monthly
