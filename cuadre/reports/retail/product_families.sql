WITH RECURSIVE link AS (
    SELECT a.codproducto AS here, b.codproducto AS there
    FROM producto AS a
    JOIN producto AS b ON b.codproducto = a.codproducto_rel
), edge AS (
    SELECT here, there FROM link UNION SELECT there, here FROM link
), connected(codproducto, other) AS (
    SELECT codproducto, codproducto FROM producto
    UNION
    SELECT codproducto, there FROM connected JOIN edge ON here = other
)
SELECT connected.codproducto, min(other) AS family_id, count(*) AS family_size,
    sum(coalesce(totalstock, 0))::BIGINT AS family_stock
FROM connected
JOIN producto ON producto.codproducto = other
GROUP BY connected.codproducto
