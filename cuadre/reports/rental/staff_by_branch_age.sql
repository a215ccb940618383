SELECT row_number() OVER (ORDER BY codigo) AS line_no, codigo AS branch_id,
    catalogo.nombre AS branch,
    count(numrut) AS employees,
    count(*) FILTER (fecnac > DATE '1984-07-15') AS aged_to_40,
    count(*) FILTER (fecnac <= DATE '1984-07-15') AS aged_over_40
FROM catalogo
LEFT JOIN trabajador ON id_sucursal = codigo
WHERE tabla = 'sucursal'
GROUP BY codigo, catalogo.nombre
