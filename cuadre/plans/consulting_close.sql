SELECT id_profesional, sum(honorario)::BIGINT AS march_fees, sueldo::BIGINT AS salary_before,
    round(sueldo * if(march_fees < 1000000, 1.10, 1.15))::BIGINT AS salary_after
FROM asesoria
JOIN trabajador USING (id_profesional)
WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
GROUP BY id_profesional, numrut, sueldo
HAVING march_fees > 0
