WITH sums AS (
    SELECT id_categoria AS category_id, kind.nombre AS category, place.nombre AS branch,
        count(*) AS n, sum(sueldo) AS pay
    FROM trabajador
    JOIN catalogo AS kind ON kind.tabla = 'categoria' AND kind.codigo = id_categoria
    JOIN catalogo AS place ON place.tabla = 'sucursal' AND place.codigo = id_sucursal
    GROUP BY ALL
)
SELECT category_id, category, n AS headcount, branch,
    replace(format('${:,}', ((2 * pay + n) // (2 * n))::BIGINT), ',', '.') AS mean_salary
FROM sums
WHERE pay > 900000 * n
ORDER BY pay / n DESC, category_id, branch
