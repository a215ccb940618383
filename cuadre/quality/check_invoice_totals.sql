SELECT folio, neto, iva, total, total - (neto::BIGINT + iva) AS difference
FROM comprobante
WHERE tipo = 'FACTURA' AND difference <> 0
