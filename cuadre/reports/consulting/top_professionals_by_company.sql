WITH earned AS (
    SELECT cod_empresa, id_profesional, count(*) AS jobs,
        sum(coalesce(honorario, 0))::BIGINT AS fees
    FROM asesoria
    WHERE year(fin_asesoria) = 2024
    GROUP BY ALL
)
SELECT cod_empresa,
    row_number() OVER (PARTITION BY cod_empresa ORDER BY fees DESC, id_profesional)::INT AS place,
    id_profesional, jobs, fees,
    sum(fees) OVER (PARTITION BY cod_empresa)::BIGINT AS company_fees
FROM earned
QUALIFY place <= 3
