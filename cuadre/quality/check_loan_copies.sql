SELECT libroid, ejemplarid, count(*) AS loan_rows, codproducto IS NOT NULL AS book_exists
FROM prestamo
LEFT JOIN producto ON codproducto = libroid
WHERE libroid IS NOT NULL AND ejemplarid IS NOT NULL
    AND NOT coalesce(list_contains(ejemplares, ejemplarid), false)
GROUP BY libroid, ejemplarid, codproducto
