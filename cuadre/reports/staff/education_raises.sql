SELECT numrut || '-' || dvrut AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', worker.nombre, appaterno, apmaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    school.nombre AS education, school.porcentaje AS bonus_percent, sueldo::BIGINT AS salary,
    round(salary * bonus_percent * 0.01)::BIGINT AS raise_amount,
    round(salary * (100 + bonus_percent) * 0.01)::BIGINT AS new_salary
FROM trabajador AS worker
JOIN catalogo AS school ON school.tabla = 'escolaridad' AND school.codigo = id_escolaridad
WHERE id_categoria IN (SELECT codigo FROM catalogo WHERE tabla = 'categoria' AND nombre = 'CAJERO')
    AND (SELECT count(*) FROM persona WHERE numrut_t = numrut) IN (1, 2)
ORDER BY bonus_percent NULLS LAST, name, rut
