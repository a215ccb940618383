WITH titled AS (
    SELECT *,
        [array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
            nullif(part, ''), '[\pL\pN]+|[^\pL\pN]+')], '')
         FOR part IN [pnombre, appaterno, apmaterno, direccion]] AS parts
    FROM persona
    WHERE celular IS NOT NULL AND renta BETWEEN 150000 AND 900000
)
SELECT replace(format('{:,}', numrun), ',', '.') || '-' || dvrun AS rut,
    concat(parts[1], ' ', parts[2], ' ', parts[3]) AS name,
    parts[4] AS address,
    '$' || replace(format('{:,}', renta), ',', '.') AS income,
    celular::VARCHAR AS mobile,
    'TRAMO ' || (4 - (renta >= 200000)::INT - (renta >= 400000)::INT - (renta > 500000)::INT)
        AS band
FROM titled
ORDER BY parts[1] NULLS LAST, parts[2] NULLS LAST, parts[3] NULLS LAST, numrun
