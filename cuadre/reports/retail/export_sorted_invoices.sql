SELECT row_number() OVER (ORDER BY fecha DESC NULLS FIRST, neto DESC NULLS FIRST, folio) AS line_no,
    folio, strftime(fecha, '%d-%m-%Y') AS issued, neto, total
FROM comprobante
WHERE tipo = 'FACTURA'
