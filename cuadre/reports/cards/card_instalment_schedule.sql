WITH instalment AS (
    SELECT nro_tarjeta, dia_pago_mensual, cupo_compra - cupo_disp_compra AS debt,
        unnest([1, 2, 3, 4, 5, 6]) AS instalment_no
    FROM tarjeta
    WHERE debt > 0
), dated AS (
    SELECT *, (DATE '2025-07-01' + to_months(instalment_no))::DATE AS first_day FROM instalment
)
SELECT nro_tarjeta, instalment_no,
    CASE
        WHEN dia_pago_mensual < 1 THEN first_day
        WHEN dia_pago_mensual > day(last_day(first_day)) THEN last_day(first_day)
        ELSE first_day + (dia_pago_mensual - 1)
    END AS due_date,
    if(instalment_no < 6, debt // 6, debt - 5 * (debt // 6)) AS amount
FROM dated
