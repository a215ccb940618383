WITH company_year AS (
    SELECT cod_empresa, unnest([2022, 2023, 2024, 2025]) AS tier_year FROM empresa
), ranked AS (
    SELECT company_year.cod_empresa, tier_year, count(fin_asesoria) AS jobs,
        (jobs >= 1)::INT + (jobs >= 30)::INT + (jobs >= 66)::INT AS height,
        [NULL, 'CLIENTE POCO CONCURRIDO', 'CLIENTE', 'CLIENTE PREMIUM'][height + 1] AS tier
    FROM company_year
    LEFT JOIN asesoria
        ON asesoria.cod_empresa = company_year.cod_empresa AND year(fin_asesoria) = tier_year
    GROUP BY company_year.cod_empresa, tier_year
)
SELECT cod_empresa, tier_year, jobs, tier, lag(tier) OVER in_time AS previous_tier,
    ['down', 'same', 'up'][2 + sign(height - lag(height) OVER in_time)] AS movement
FROM ranked
WINDOW in_time AS (PARTITION BY cod_empresa ORDER BY tier_year)
QUALIFY tier_year >= 2023
