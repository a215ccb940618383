WITH loan AS (
    SELECT libroid, ejemplarid, fecha_inicio,
        coalesce(max(fecha_entrega) - 1, DATE '2025-07-15') AS last_day
    FROM prestamo
    WHERE libroid IS NOT NULL AND ejemplarid IS NOT NULL
    GROUP BY prestamoid, libroid, ejemplarid, fecha_inicio
), loan_day AS (
    SELECT libroid, ejemplarid,
        unnest(generate_series(fecha_inicio, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM loan
), clash AS (
    SELECT libroid, ejemplarid, day, count(*) AS loans FROM loan_day GROUP BY ALL HAVING loans > 1
)
SELECT libroid, ejemplarid, min(day) AS first_day, max(loans) AS peak_loans,
    count(*) AS days_overlapping
FROM clash
GROUP BY libroid, ejemplarid
