WITH fines AS (
    SELECT round(vunitario::BIGINT * date_diff('day', fecha_termino, fecha_entrega)
        * (100.00 - coalesce(porcentaje, 0)::DECIMAL(5, 2)) * 0.0003)::BIGINT AS control
    FROM prestamo
    JOIN persona ON numrun = alumnoid
    JOIN producto ON codproducto = libroid
    JOIN catalogo ON tabla = 'carrera' AND codigo = carreraid
    WHERE year(fecha_termino) = 2023 AND fecha_entrega > fecha_termino
), tiers AS (
    SELECT round(iva_declarado::DECIMAL(20, 2) * round(count(*) / 12)::INT * 0.01)::BIGINT AS control
    FROM asesoria
    JOIN empresa USING (cod_empresa)
    WHERE year(fin_asesoria) = 2024
    GROUP BY rut_empresa, dv_empresa, nombre_empresa, iva_declarado, fecha_iniciacion_actividades
), cashiers AS (
    SELECT tickets AS control
    FROM (
        SELECT numrut_t, count(*) AS tickets FROM comprobante WHERE tipo = 'TICKET'
        GROUP BY numrut_t HAVING sum(total) > 50000
    )
    JOIN trabajador ON numrut = numrut_t
    JOIN catalogo AS kind ON kind.tabla = 'categoria' AND kind.codigo = id_categoria
    JOIN catalogo AS place ON place.tabla = 'comuna' AND place.codigo = id_ciudad
    WHERE upper(kind.nombre) = 'CAJERO'
), readings(report, row_count, control) AS (
    SELECT 'late_return_fines', count(*), sum(control) FROM fines
    UNION ALL SELECT 'advised_company_tiers', count(*), sum(control) FROM tiers
    UNION ALL SELECT 'cashier_sales', count(*), sum(control) FROM cashiers
    UNION ALL SELECT 'surname_lookup', count(*), sum(sueldo) FROM trabajador WHERE apmaterno = 'PEREZ'
    UNION ALL SELECT 'surname_lookup_ignore_case', count(*), sum(sueldo) FROM trabajador
        WHERE upper(appaterno) = 'ROMERO'
    UNION ALL SELECT 'student_loans', count(*), count(*) - count(fecha_entrega) FROM prestamo
        WHERE alumnoid = (
            SELECT alumnoid FROM prestamo GROUP BY 1 ORDER BY count(alumnoid) DESC, 1 LIMIT 1)
    UNION ALL SELECT 'book_loans', count(*), count(*) - count(fecha_entrega) FROM prestamo
        WHERE libroid = (
            SELECT libroid FROM prestamo GROUP BY 1 ORDER BY count(libroid) DESC, 1 LIMIT 1)
)
SELECT unnest(['before', 'after']) AS stage, report, row_count,
    coalesce(control, 0)::BIGINT AS control_total
FROM readings
