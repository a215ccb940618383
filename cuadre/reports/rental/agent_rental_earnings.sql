WITH held AS (
    SELECT numrut, sueldo, valor_arriendo,
        fecini_arriendo <= DATE '2025-07-15'
            AND coalesce(fecter_arriendo > DATE '2025-07-15', true) AS is_let
    FROM propiedad
    JOIN trabajador ON numrut = numrut_emp
), agent AS (
    SELECT numrut, sueldo, count(*) AS properties, count(*) FILTER (is_let) AS properties_let,
        sum(if(is_let, valor_arriendo, 0))::BIGINT AS rent_roll
    FROM held
    GROUP BY numrut, sueldo
)
SELECT numrut, properties, properties_let, rent_roll, coalesce(max(monto), 0) AS commission,
    sueldo + commission AS earnings
FROM agent
LEFT JOIN catalogo ON tabla = 'comision_arriendo' AND properties_let BETWEEN desde AND hasta
GROUP BY numrut, sueldo, properties, properties_let, rent_roll
