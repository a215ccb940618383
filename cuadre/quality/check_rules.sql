SELECT 'customer_status' AS rule_name, numrun::VARCHAR AS row_key, estado AS bad_value
FROM persona
WHERE estado NOT IN ('A', 'B', '')
UNION ALL
SELECT 'document_status', folio::VARCHAR, estado
FROM comprobante
WHERE estado NOT IN ('EM', 'PA', 'NC', '')
UNION ALL
SELECT 'fee_limit', concat_ws('|', id_profesional, cod_empresa, inicio_asesoria), honorario::VARCHAR
FROM asesoria
WHERE honorario > 1000000
UNION ALL
SELECT 'end_after_start', concat_ws('|', id_profesional, cod_empresa, inicio_asesoria),
    fin_asesoria::VARCHAR
FROM asesoria
WHERE fin_asesoria < inicio_asesoria
UNION ALL
SELECT 'hired_after_birth', numrut::VARCHAR, fecing::VARCHAR
FROM trabajador
WHERE fecing < fecnac
