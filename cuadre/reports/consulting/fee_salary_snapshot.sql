SELECT sum(honorario)::BIGINT AS march_fees, id_profesional, numrut, sueldo::BIGINT AS salary
FROM asesoria
JOIN trabajador USING (id_profesional)
WHERE strftime(fin_asesoria, '%Y-%m') = '2024-03'
GROUP BY ALL
HAVING march_fees > 0
ORDER BY id_profesional
