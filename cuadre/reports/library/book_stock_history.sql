WITH loan AS (
    SELECT prestamoid, libroid, ejemplarid, fecha_inicio, max(fecha_entrega) AS returned
    FROM prestamo
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE
        AS check_day
)
SELECT codproducto AS book_id, check_day, list_unique(ejemplares)::BIGINT AS copies,
    count(DISTINCT ejemplarid) AS copies_out, copies - copies_out AS on_shelf
FROM loan
JOIN producto ON codproducto = libroid AND list_contains(ejemplares, ejemplarid)
JOIN calendar ON fecha_inicio <= check_day AND coalesce(returned > check_day, true)
GROUP BY codproducto, check_day, ejemplares
