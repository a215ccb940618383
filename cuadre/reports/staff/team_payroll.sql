WITH RECURSIVE reports_to(member, boss) AS (
    SELECT numrut, numrut_sup FROM trabajador
    UNION
    SELECT member, numrut_sup FROM reports_to JOIN trabajador ON numrut = boss
), earned AS (
    SELECT id_profesional, sum(honorario) AS fees
    FROM asesoria
    WHERE year(fin_asesoria) = 2024
    GROUP BY id_profesional
)
SELECT boss AS numrut, count(*) FILTER (numrut_sup = boss) AS direct_reports,
    count(*) AS team_size, sum(sueldo)::BIGINT AS team_salary,
    sum(coalesce(fees, 0))::BIGINT AS team_fees
FROM reports_to
JOIN trabajador AS worker ON worker.numrut = member
LEFT JOIN earned USING (id_profesional)
WHERE boss <> member AND boss IN (SELECT numrut FROM trabajador)
GROUP BY boss
