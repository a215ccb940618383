WITH held AS (
    SELECT *, max(cupo_disp_compra) FILTER (year(fecha_solic_tarjeta) = 2024) OVER () AS bar
    FROM tarjeta
    JOIN persona USING (numrun)
)
SELECT replace(format('{:,}', numrun), ',', '.') || '-' || dvrun AS rut,
    date_sub('year', fecha_nacimiento, DATE '2025-07-15')::INT AS age,
    format('{:>11}', if(cupo_disp_compra < 0, '-$', '$')
        || replace(format('{:,}', abs(cupo_disp_compra)), ',', '.')) AS available_credit,
    upper(nombre) AS customer_type
FROM held
JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
WHERE cupo_disp_compra >= bar
ORDER BY age NULLS LAST, rut, available_credit
