SELECT replace(format('{:,}', numrun), ',', '.') || '-' || dvrun AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    upper(job.nombre) AS profession,
    strftime(fecha_inscripcion, '%d-%m-%Y') AS enrolled,
    nullif(direccion, '') AS address
FROM (SELECT *, round(avg(year(fecha_inscripcion)) OVER ()) AS mean_year FROM persona)
JOIN catalogo AS job ON job.tabla = 'profesion' AND job.codigo = cod_prof_ofic
JOIN catalogo AS kind ON kind.tabla = 'tipo_cliente' AND kind.codigo = cod_tipo_cliente
WHERE year(fecha_inscripcion) > mean_year
    AND kind.nombre = 'Trabajadores dependientes'
    AND profession IN ('CONTADOR', 'VENDEDOR')
ORDER BY numrun
