WITH job AS (
    SELECT * FROM asesoria JOIN empresa USING (cod_empresa)
), in_both AS (
    SELECT id_profesional FROM job GROUP BY ALL HAVING list_has_all(list(cod_sector), [3, 4])
), finished AS (
    SELECT id_profesional,
        count(*) FILTER (cod_sector = 3) AS banking_jobs,
        coalesce(sum(honorario) FILTER (cod_sector = 3), 0)::BIGINT AS banking_fees,
        count(*) FILTER (cod_sector = 4) AS retail_jobs,
        coalesce(sum(honorario) FILTER (cod_sector = 4), 0)::BIGINT AS retail_fees
    FROM job
    SEMI JOIN catalogo ON tabla = 'sector' AND codigo = cod_sector
    WHERE fin_asesoria <= DATE '2025-07-15'
    GROUP BY id_profesional
)
SELECT id_profesional,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat_ws(' ', appaterno, apmaterno, nombre),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    banking_jobs, banking_fees, retail_jobs, retail_fees,
    banking_jobs + retail_jobs AS total_jobs, banking_fees + retail_fees AS total_fees
FROM trabajador
JOIN in_both USING (id_profesional)
JOIN finished USING (id_profesional)
ORDER BY id_profesional
