WITH earned AS (
    SELECT id_profesional, if(sum(honorario) < 1000000, 1.10, 1.15) AS factor
    FROM asesoria
    WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03' AND honorario IS NOT NULL
    GROUP BY id_profesional
)
SELECT id_profesional, numrut, round(sueldo * coalesce(factor, 1.00))::BIGINT AS sueldo
FROM trabajador
LEFT JOIN earned USING (id_profesional)
