WITH sales AS (
    SELECT numrut, sueldo, comision, fecing, date_trunc('month', fecha)::DATE AS pay_month,
        sum(coalesce(neto, 0))::BIGINT AS net_sales
    FROM comprobante
    JOIN trabajador ON numrut = numrut_t
    WHERE tipo = 'FACTURA' AND fecha IS NOT NULL
    GROUP BY ALL
), banded AS (
    SELECT sales.*, coalesce(max(porcentaje), 0) AS tenure_percent
    FROM sales
    LEFT JOIN catalogo ON tabla = 'tramo_antiguedad'
        AND date_sub('year', fecing, pay_month) BETWEEN desde AND hasta
        AND vig_desde <= pay_month AND (vig_hasta IS NULL OR pay_month <= vig_hasta)
    GROUP BY ALL
)
SELECT numrut, pay_month, net_sales, sueldo::BIGINT AS base_pay,
    round(net_sales * coalesce(comision, 0))::BIGINT AS commission,
    round(base_pay * tenure_percent * 0.01)::BIGINT AS tenure_bonus,
    base_pay + commission + tenure_bonus AS total_pay
FROM banded
