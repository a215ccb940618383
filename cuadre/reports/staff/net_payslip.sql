WITH june AS (
    SELECT * FROM comprobante WHERE fecha BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), agent AS (
    SELECT numrut_emp, count(*) FILTER (fecini_arriendo <= DATE '2025-06-30'
        AND coalesce(fecter_arriendo > DATE '2025-06-30', true)) AS properties_let
    FROM propiedad
    GROUP BY numrut_emp
), worker AS (
    SELECT *,
        (SELECT sum(neto)::BIGINT FROM june WHERE numrut_t = numrut AND tipo = 'FACTURA') AS invoiced,
        (SELECT sum(valor_comision)::BIGINT FROM june WHERE numrut_t = numrut AND tipo = 'TICKET')
            AS on_tickets,
        (SELECT max(monto) FROM agent, catalogo WHERE numrut_emp = numrut
            AND tabla = 'comision_arriendo' AND properties_let BETWEEN desde AND hasta) AS letting,
        (SELECT max(porcentaje) FROM catalogo WHERE tabla = 'tramo_antiguedad'
            AND date_sub('year', fecing, DATE '2025-06-01') BETWEEN desde AND hasta
            AND DATE '2025-06-01' BETWEEN vig_desde AND coalesce(vig_hasta, DATE '2025-06-01'))
            AS tenure_rate,
        (SELECT porcentaje FROM catalogo WHERE tabla = 'afp' AND codigo = cod_afp) AS pension_rate,
        (SELECT porcentaje FROM catalogo WHERE tabla = 'isapre' AND codigo = cod_isapre)
            AS health_rate
    FROM trabajador
    WHERE fecing <= DATE '2025-06-30'
)
SELECT numrut, DATE '2025-06-01' AS pay_month, sueldo::BIGINT AS base_pay,
    round(coalesce(invoiced * comision, 0) + coalesce(on_tickets, 0))::BIGINT AS sales_commission,
    coalesce(letting, 0) AS letting_commission,
    round(base_pay * coalesce(tenure_rate, 0) * 0.01)::BIGINT AS tenure_bonus,
    (CASE cod_tpcontrato WHEN 1 THEN 150000 WHEN 2 THEN 120000 WHEN 3 THEN 60000 WHEN 4 THEN 50000
        ELSE 0 END)::BIGINT AS travel_allowance,
    40000::BIGINT AS meal_allowance,
    base_pay + sales_commission + letting_commission + tenure_bonus + travel_allowance
        + meal_allowance AS gross_pay,
    round(base_pay * coalesce(pension_rate, 0) * 0.01)::BIGINT AS pension,
    round(base_pay * coalesce(health_rate, 0) * 0.01)::BIGINT AS health,
    gross_pay - pension - health AS net_pay
FROM worker
