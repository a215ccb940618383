SELECT 5 * row_number() OVER (
        ORDER BY inicio_asesoria, id_profesional, cod_empresa, fin_asesoria NULLS LAST,
            honorario NULLS LAST) AS engagement_id,
    *
FROM asesoria
