SELECT numrut || '-' || dvrut AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', worker.nombre, appaterno, apmaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    trade.nombre AS profession, insurer.nombre AS health_plan, sueldo::BIGINT AS salary,
    coalesce(comision, 0.00) AS commission_rate,
    round(salary * commission_rate)::BIGINT AS commission,
    round(salary * coalesce(band.porcentaje, 0.00) * 0.01)::BIGINT AS band_fee,
    coalesce(MAP {1: 150000, 2: 120000, 3: 60000, 4: 50000}[cod_tpcontrato], 0)::BIGINT
        AS allowance,
    round(salary * (1.00 + commission_rate + coalesce(band.porcentaje, 0.00) * 0.01) + allowance)
        ::BIGINT AS total_pay
FROM trabajador AS worker
JOIN catalogo AS trade ON trade.tabla = 'profesion' AND trade.codigo = cod_profesion
JOIN catalogo AS insurer ON insurer.tabla = 'isapre' AND insurer.codigo = cod_isapre
JOIN catalogo AS band ON band.tabla = 'rango_sueldo' AND sueldo BETWEEN band.desde AND band.hasta
ORDER BY profession, salary DESC, commission_rate, rut, total_pay
