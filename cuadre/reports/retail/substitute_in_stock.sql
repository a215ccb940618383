WITH RECURSIVE walk(origin, reached, onward, stock, visited) AS (
    SELECT codproducto, codproducto, codproducto_rel, totalstock, [codproducto]
    FROM producto
    WHERE totalstock <= 0
    UNION ALL
    SELECT origin, codproducto, codproducto_rel, totalstock, list_append(visited, codproducto)
    FROM walk
    JOIN producto ON codproducto = onward
    WHERE coalesce(stock, 0) <= 0 AND NOT list_contains(visited, codproducto)
)
SELECT codproducto, reached AS substitute_id, (len(visited) - 1)::INT AS hops,
    stock AS substitute_stock
FROM producto
LEFT JOIN walk ON origin = codproducto AND stock > 0
WHERE totalstock <= 0
