WITH client AS (
    SELECT rut_empresa, dv_empresa, nombre_empresa, iva_declarado, fecha_iniciacion_actividades,
        round(count(*) / 12)::BIGINT AS monthly_jobs
    FROM asesoria
    JOIN empresa USING (cod_empresa)
    WHERE year(fin_asesoria) = 2024
    GROUP BY ALL
), tiers(lowest, tier, promotion) AS (
    VALUES (0, 'CLIENTE POCO CONCURRIDO', 'CAPTAR CLIENTE'),
        (3, 'CLIENTE', '1 ASESORIA 20% DE DESCUENTO'),
        (6, 'CLIENTE PREMIUM', '1 ASESORIA GRATIS')
)
SELECT concat(replace(format('{:,}', rut_empresa), ',', '.'), '-', dv_empresa) AS rut,
    upper(nombre_empresa) AS name,
    round(iva_declarado)::BIGINT AS tax,
    date_sub('year', fecha_iniciacion_actividades, DATE '2025-07-15')::INT AS age_years,
    monthly_jobs,
    round(iva_declarado::DECIMAL(20, 2) * monthly_jobs::INT * 0.01)::BIGINT AS tax_refund,
    tier, promotion
FROM client
ASOF JOIN tiers ON monthly_jobs >= lowest
ORDER BY name, rut, tax NULLS FIRST, age_years NULLS FIRST
