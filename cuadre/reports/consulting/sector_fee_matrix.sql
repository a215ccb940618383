WITH job AS (
    SELECT year(fin_asesoria)::INT AS end_year, cod_profesion, cod_sector, id_profesional,
        coalesce(honorario, 0) AS fee
    FROM asesoria
    JOIN trabajador USING (id_profesional)
    JOIN empresa USING (cod_empresa)
    WHERE fin_asesoria IS NOT NULL
)
SELECT CASE grouping(end_year, cod_profesion) WHEN 0 THEN 'detail' WHEN 1 THEN 'year' ELSE 'total'
    END AS row_level,
    end_year, cod_profesion,
    sum(if(cod_sector = 3, fee, 0))::BIGINT AS banking_fees,
    sum(if(cod_sector = 4, fee, 0))::BIGINT AS retail_fees,
    sum(if(cod_sector IN (3, 4), 0, fee))::BIGINT AS other_fees,
    count(DISTINCT id_profesional) AS professionals
FROM job
GROUP BY ROLLUP (end_year, cod_profesion)
HAVING count(*) > 0
