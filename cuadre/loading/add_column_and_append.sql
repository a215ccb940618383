SELECT folio, tipo, fecha, total, if(year(fecha) >= 2025, valor_comision, NULL) AS valor_comision
FROM comprobante
