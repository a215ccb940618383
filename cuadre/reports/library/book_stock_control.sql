WITH listed AS (
    SELECT codproducto, descripcion, unnest(ejemplares) AS number FROM producto
), counted AS (
    SELECT libroid, ejemplarid
    FROM prestamo
    WHERE empleadoid IN (150, 180, 190) AND strftime(fecha_inicio, '%Y-%m') = '2023-07'
)
SELECT row_number() OVER (ORDER BY codproducto) AS control_id,
    codproducto AS book_id, descripcion AS title,
    count(*) AS total_copies, count(DISTINCT ejemplarid) AS on_loan,
    total_copies - on_loan AS available,
    ((200 * on_loan + total_copies) // (2 * total_copies)) || '%' AS loan_percent,
    if(available > 2, 'S', 'N') AS critical_stock
FROM listed
LEFT JOIN counted ON libroid = codproducto AND ejemplarid = number
WHERE number IS NOT NULL
GROUP BY codproducto, descripcion
ORDER BY codproducto
