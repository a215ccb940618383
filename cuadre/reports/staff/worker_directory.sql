SELECT upper(concat_ws(' ', worker.nombre, appaterno, apmaterno)) AS name,
    format('{:>11}-{}', replace(format('{:,}', numrut), ',', '.'), dvrut) AS rut,
    upper(kind.nombre) AS worker_type,
    coalesce(upper(place.nombre), 'SIN CIUDAD') AS city,
    format('{:>11}', replace(format('${:,}', sueldo), ',', '.')) AS salary
FROM trabajador AS worker
LEFT JOIN catalogo AS kind ON kind.tabla = 'categoria' AND kind.codigo = id_categoria
LEFT JOIN catalogo AS place ON place.tabla = 'comuna' AND place.codigo = id_ciudad
WHERE sueldo BETWEEN 650000 AND 3000000
ORDER BY coalesce(upper(place.nombre), 'ZZZZ') DESC, sueldo, numrut
