WITH tested(band_list, numrut, tested_value) AS (
    SELECT 'rango_sueldo', numrut, sueldo FROM trabajador
    UNION ALL
    SELECT 'bono_antiguedad', numrut, date_sub('year', fecing, DATE '2025-07-15') FROM trabajador
)
SELECT band_list, numrut, tested_value, count(codigo) AS bands_matched
FROM tested
LEFT JOIN catalogo ON tabla = band_list AND tested_value BETWEEN desde AND hasta
GROUP BY band_list, numrut, tested_value
HAVING bands_matched <> 1
