WITH job AS (
    SELECT id_profesional, coalesce(honorario, 0) AS fee
    FROM asesoria
    SEMI JOIN empresa USING (cod_empresa)
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-04'
), figures AS (
    SELECT id_profesional, count(*) AS jobs, sum(fee)::BIGINT AS total_fees,
        (sign(total_fees) * ((2 * abs(total_fees) + jobs) // (2 * jobs)))::BIGINT AS mean_fee,
        min(fee) AS min_fee, max(fee) AS max_fee
    FROM job
    GROUP BY id_profesional
)
SELECT id_profesional,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', appaterno, apmaterno, worker.nombre),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    trade.nombre AS profession, place.nombre AS district,
    jobs, total_fees, mean_fee, min_fee, max_fee
FROM figures
JOIN trabajador AS worker USING (id_profesional)
JOIN catalogo AS trade ON trade.tabla = 'profesion' AND trade.codigo = cod_profesion
LEFT JOIN catalogo AS place ON place.tabla = 'comuna' AND place.codigo = id_ciudad
ORDER BY id_profesional
