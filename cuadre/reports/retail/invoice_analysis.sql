SELECT folio,
    strftime(fecha, '%d') || ' de ' || rpad(
        ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
         'Octubre', 'Noviembre', 'Diciembre'][month(fecha)], 10, ' ') AS issued,
    year(fecha)::INT AS issue_year,
    lpad(numrun_cli || '-' || coalesce(dvrun_cli, ''), 10, '0') AS customer_rut,
    concat('$', replace(format('{:,}', neto), ',', '.')) AS net,
    concat('$', replace(format('{:,}', iva), ',', '.')) AS tax,
    concat('$', replace(format('{:,}', invoice.total), ',', '.')) AS total,
    CASE
        WHEN invoice.total IS NULL OR invoice.total < 0 OR invoice.total > 100000 THEN 'Alto'
        WHEN invoice.total > 50000 THEN 'Medio'
        ELSE 'Bajo'
    END AS size_class,
    coalesce(MAP {1: 'EFECTIVO', 2: 'TARJETA DEBITO', 3: 'TARJETA CREDITO'}[codpago], 'CHEQUE')
        AS payment
FROM comprobante AS invoice
WHERE tipo = 'FACTURA' AND year(fecha) = 2024
ORDER BY fecha DESC, neto DESC NULLS FIRST, folio
