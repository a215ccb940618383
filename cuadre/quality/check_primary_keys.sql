WITH keys(table_name, key_value) AS (
    SELECT 'asesoria', concat_ws('|', id_profesional, cod_empresa, inicio_asesoria) FROM asesoria
    UNION ALL
    SELECT 'prestamo', prestamoid::VARCHAR FROM prestamo
    UNION ALL
    SELECT 'empresa', coalesce(rut_empresa::VARCHAR, 'null') FROM empresa
)
SELECT table_name, key_value, count(*) AS row_count,
    if(key_value = 'null', 'null', 'repeated') AS problem
FROM keys
GROUP BY table_name, key_value
HAVING row_count > 1 OR problem = 'null'
