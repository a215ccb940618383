SELECT row_number() OVER (ORDER BY codigo) AS line_no, codigo AS type_id, nombre AS type_name,
    count(nro_propiedad) AS properties,
    count(*) FILTER (fecini_arriendo <= DATE '2025-07-15'
        AND coalesce(fecter_arriendo > DATE '2025-07-15', true)) AS properties_let,
    properties - properties_let AS properties_vacant,
    DATE '2025-07-15' AS run_date
FROM catalogo
LEFT JOIN propiedad ON id_tipo_propiedad = codigo
WHERE tabla = 'tipo_propiedad'
GROUP BY codigo, nombre
