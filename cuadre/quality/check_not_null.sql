WITH tested AS (
    SELECT numrun,
        list_filter([
            if(coalesce(dvrun, '') = '', 'dvrun', NULL),
            if(coalesce(pnombre, '') = '', 'pnombre', NULL),
            if(coalesce(appaterno, '') = '', 'appaterno', NULL),
            if(fecha_nacimiento IS NULL, 'fecha_nacimiento', NULL),
            if(fecha_inscripcion IS NULL, 'fecha_inscripcion', NULL),
            if(coalesce(direccion, '') = '', 'direccion', NULL),
            if(codcomuna IS NULL, 'codcomuna', NULL),
            if(cod_prof_ofic IS NULL, 'cod_prof_ofic', NULL),
            if(cod_tipo_cliente IS NULL, 'cod_tipo_cliente', NULL)
        ], lambda name: name IS NOT NULL) AS missing
    FROM persona
)
SELECT numrun, array_to_string(missing, ',') AS missing_columns, len(missing)::INT AS missing_count
FROM tested
WHERE missing_count > 0
