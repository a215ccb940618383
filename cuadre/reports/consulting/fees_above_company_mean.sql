WITH compared AS (
    SELECT *, sum(honorario) OVER company AS fees, count(honorario) OVER company AS n
    FROM asesoria
    WINDOW company AS (PARTITION BY cod_empresa)
)
SELECT id_profesional, cod_empresa, inicio_asesoria, honorario,
    (sign(fees) * ((2 * abs(fees) + n) // (2 * n)))::BIGINT AS company_mean
FROM compared
WHERE honorario::HUGEINT * n > 2 * fees
