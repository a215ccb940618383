WITH job_day AS (
    SELECT cod_empresa,
        unnest(generate_series(
            inicio_asesoria, coalesce(fin_asesoria, DATE '2025-07-15'), INTERVAL 1 DAY
        ))::DATE AS day
    FROM asesoria
), daily AS (
    SELECT cod_empresa, day, count(*) AS jobs FROM job_day GROUP BY ALL
)
SELECT cod_empresa, max(jobs) AS peak_jobs, first(day ORDER BY jobs DESC, day) AS peak_day,
    count(*) AS days_engaged
FROM daily
GROUP BY cod_empresa
