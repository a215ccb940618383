WITH loan AS (
    SELECT alumnoid, libroid, count(fecha_entrega) > 0 AS returned,
        coalesce(max(fecha_entrega), DATE '2025-07-15') - max(fecha_termino) AS days_late
    FROM prestamo
    GROUP BY prestamoid, alumnoid, libroid
), fined AS (
    SELECT alumnoid, returned,
        round(vunitario * days_late * (100.00 - coalesce(porcentaje, 0.00)) * 0.0003) AS fine
    FROM loan
    JOIN persona ON numrun = alumnoid
    JOIN producto ON codproducto = libroid
    LEFT JOIN catalogo ON tabla = 'carrera' AND codigo = carreraid
    WHERE days_late > 0 AND vunitario IS NOT NULL
)
SELECT alumnoid, count(*) AS late_loans, sum(if(returned, fine, 0))::BIGINT AS returned_fines,
    sum(if(returned, 0, fine))::BIGINT AS accruing_fines
FROM fined
GROUP BY alumnoid
