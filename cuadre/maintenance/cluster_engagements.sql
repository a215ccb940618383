SELECT cod_empresa, year(fin_asesoria)::INT AS end_year, count(*) AS jobs,
    sum(coalesce(honorario, 0))::BIGINT AS fees,
    min(fin_asesoria) AS first_end, max(fin_asesoria) AS last_end
FROM asesoria
GROUP BY cod_empresa, end_year
