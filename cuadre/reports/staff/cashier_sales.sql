WITH sales AS (
    SELECT numrut_t, count(*) AS tickets, sum(coalesce(total, 0))::BIGINT AS amount,
        sum(coalesce(valor_comision, 0))::BIGINT AS earned
    FROM comprobante
    WHERE tipo = 'TICKET'
    GROUP BY numrut_t
)
SELECT format('{:>11}-{}', replace(format('{:,}', numrut), ',', '.'), dvrut) AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', worker.nombre, appaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    tickets,
    format('{:>11}', replace(format('${:,}', amount), ',', '.')) AS sold,
    format('{:>11}', if(earned < 0, '-$', '$')
        || replace(format('{:,}', abs(earned)), ',', '.')) AS commission,
    upper(kind.nombre) AS worker_type, upper(place.nombre) AS city
FROM sales
JOIN trabajador AS worker ON numrut = numrut_t
JOIN catalogo AS kind ON kind.tabla = 'categoria' AND kind.codigo = id_categoria
JOIN catalogo AS place ON place.tabla = 'comuna' AND place.codigo = id_ciudad
WHERE worker_type = 'CAJERO' AND amount > 50000
ORDER BY amount DESC, numrut
