-- The lines of the bonus statement, without their numbers, which may be given in any order.
SELECT numrut || '-' || dvrut AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', worker.nombre, appaterno, apmaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    sueldo::BIGINT AS salary,
    coalesce(folio::VARCHAR, 'No hay info') AS ticket,
    coalesce(nullif(direccion, ''), 'No hay info') AS address,
    insurer.nombre AS health_plan,
    coalesce(total, 0)::BIGINT AS amount,
    round(amount * if(amount > 100000, 0.07, if(amount > 50000, 0.05, 0.00)))::BIGINT AS bonus,
    salary + bonus AS pay_with_bonus,
    round(salary * (100 + coalesce(band.porcentaje, 0)) * 0.01)::BIGINT AS pay_with_tenure
FROM trabajador AS worker
JOIN catalogo AS insurer ON insurer.tabla = 'isapre' AND insurer.codigo = cod_isapre
LEFT JOIN comprobante ON tipo = 'TICKET' AND numrut_t = numrut
LEFT JOIN catalogo AS band ON band.tabla = 'bono_antiguedad'
    AND date_sub('year', fecing, DATE '2025-07-15') BETWEEN band.desde AND band.hasta
WHERE insurer.porcentaje > 4 AND fecnac > DATE '1975-07-15'
ORDER BY amount DESC, name, rut, ticket, pay_with_tenure
