WITH days(read_on) AS (
    VALUES (DATE '2024-12-31'), (DATE '2025-01-01'), (DATE '2025-07-15'), (DATE '2026-01-01')
), clients AS (
    SELECT read_on, iva_declarado, fecha_iniciacion_actividades AS founded,
        round(count(*) / 12)::INT AS monthly_jobs
    FROM asesoria
    JOIN days ON year(fin_asesoria) = year(read_on) - 1
    JOIN empresa USING (cod_empresa)
    GROUP BY read_on, rut_empresa, dv_empresa, nombre_empresa, iva_declarado, founded
), shown(read_on, view_name, label, amount, elapsed) AS (
    SELECT read_on, 'advised_company_tiers',
        CASE WHEN monthly_jobs > 5 THEN 'CLIENTE PREMIUM' WHEN monthly_jobs >= 3 THEN 'CLIENTE'
            ELSE 'CLIENTE POCO CONCURRIDO' END,
        round(iva_declarado::DECIMAL(20, 2) * monthly_jobs * 0.01)::BIGINT,
        date_sub('year', founded, read_on)
    FROM clients
    UNION ALL
    SELECT read_on, 'late_return_fines', nombre,
        round(vunitario::BIGINT * date_diff('day', fecha_termino, fecha_entrega)
            * (100.00 - coalesce(porcentaje, 0)::DECIMAL(5, 2)) * 0.0003)::BIGINT,
        date_diff('day', fecha_termino, fecha_entrega)
    FROM prestamo
    JOIN days ON year(fecha_termino) = year(read_on) - 2
    JOIN persona ON numrun = alumnoid
    JOIN producto ON codproducto = libroid
    JOIN catalogo ON tabla = 'carrera' AND codigo = carreraid
    WHERE fecha_entrega > fecha_termino
)
SELECT read_on, view_name, label, count(*) AS row_count,
    coalesce(sum(amount), 0)::BIGINT AS amount, coalesce(sum(elapsed), 0)::BIGINT AS elapsed
FROM shown
GROUP BY ALL
