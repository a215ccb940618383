WITH adviser AS (
    SELECT list(DISTINCT cod_sector) AS sectors
    FROM asesoria
    JOIN empresa USING (cod_empresa)
    GROUP BY id_profesional
)
SELECT a.codigo AS sector_a, b.codigo AS sector_b,
    count(*) FILTER (a.codigo IN sectors AND b.codigo IN sectors) AS in_both,
    count(*) FILTER (a.codigo IN sectors) - in_both AS only_a,
    count(*) FILTER (b.codigo IN sectors) - in_both AS only_b
FROM catalogo AS a
JOIN catalogo AS b ON b.tabla = a.tabla AND b.codigo > a.codigo
LEFT JOIN adviser ON list_has_any(sectors, [a.codigo, b.codigo])
WHERE a.tabla = 'sector'
GROUP BY a.codigo, b.codigo
