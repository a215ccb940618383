WITH sums AS (
    SELECT codigo, nombre, count(*) AS n, sum(valor_arriendo) AS rent,
        sum(superficie * 100)::HUGEINT AS area,
        round(avg(valor_arriendo / nullif(superficie, 0)), 7) AS per_m2
    FROM propiedad
    JOIN catalogo ON tabla = 'tipo_propiedad' AND codigo = id_tipo_propiedad
    GROUP BY codigo, nombre
)
SELECT codigo AS type_id, nombre AS type_name, n AS properties,
    replace(format('${:,}', (sign(rent) * ((2 * abs(rent) + n) // (2 * n)))::BIGINT), ',', '.')
        AS mean_rent,
    ((sign(area) * ((2 * abs(area) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(7, 2) AS mean_area,
    replace(format('${:,}', round(per_m2)::BIGINT), ',', '.') AS rent_per_m2,
    CASE WHEN per_m2 > 10000 THEN 'Alto' WHEN per_m2 >= 5000 THEN 'Medio' ELSE 'Económico' END
        AS price_class
FROM sums
WHERE per_m2 > 1000
ORDER BY per_m2 DESC, codigo
