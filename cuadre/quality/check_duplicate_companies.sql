SELECT cod_empresa, min(cod_empresa) OVER client AS first_code,
    count(*) OVER client AS registrations, nombre_empresa
FROM empresa
WINDOW client AS (
    PARTITION BY rut_empresa, dv_empresa, nombre_empresa, iva_declarado,
        fecha_iniciacion_actividades)
QUALIFY cod_empresa > first_code
