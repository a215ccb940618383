WITH RECURSIVE earned AS (
    SELECT id_profesional, month(fin_asesoria) AS fee_month,
        if(sum(honorario) < 1000000, 1.10, 1.15) AS factor
    FROM asesoria
    WHERE year(fin_asesoria) = 2024 AND honorario IS NOT NULL
    GROUP BY id_profesional, fee_month
), pay(id_profesional, salary_before, months_done, raises, salary_after) AS (
    SELECT id_profesional, sueldo::BIGINT, 0, 0, sueldo::BIGINT FROM trabajador
    UNION ALL
    SELECT pay.id_profesional, salary_before, months_done + 1, raises + (factor IS NOT NULL)::INT,
        round(salary_after * coalesce(factor, 1.00))::BIGINT
    FROM pay
    LEFT JOIN earned ON earned.id_profesional = pay.id_profesional AND fee_month = months_done + 1
    WHERE months_done < 12
)
SELECT id_profesional, salary_before, raises, salary_after
FROM pay
WHERE months_done = 12
