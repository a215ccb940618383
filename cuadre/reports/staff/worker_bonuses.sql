WITH worker AS (
    SELECT numrut, dvrut, fecing, status.nombre AS status,
        date_sub('year', fecing, DATE '2025-07-15')::INT AS tenure_years,
        (SELECT count(*) FROM persona WHERE persona.numrut_t = numrut) AS dependants,
        [concat_ws(' ', trabajador.nombre, appaterno, apmaterno), insurer.nombre, fund.nombre]
            AS texts,
        [sueldo,
         round(sueldo * if(upper(insurer.nombre) = 'FONASA', 0.01, 0.00)),
         round(sueldo * if(tenure_years > 10, 0.15, 0.10))]::BIGINT[] AS amounts
    FROM trabajador
    JOIN est_civil ON est_civil.numrut_t = numrut
    JOIN catalogo AS insurer ON insurer.tabla = 'isapre' AND insurer.codigo = cod_isapre
    JOIN catalogo AS fund ON fund.tabla = 'afp' AND fund.codigo = cod_afp
    JOIN catalogo AS status ON status.tabla = 'estado_civil' AND status.codigo = id_estcivil
    WHERE coalesce(fecter_estcivil > DATE '2025-07-15', true)
), written AS (
    SELECT *,
        [array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
            part, '[\pL\pN]+|[^\pL\pN]+')], '') FOR part IN texts] AS titled,
        [format('{:>11}', if(a < 0, '-$', '$') || replace(format('{:,}', abs(a)), ',', '.'))
         FOR a IN amounts] AS pesos
    FROM worker
)
SELECT format('{:>11}-{}', replace(format('{:,}', numrut), ',', '.'), dvrut) AS rut,
    titled[1] AS name, strftime(fecing, '%Y') AS hire_year, tenure_years, dependants,
    titled[2] AS health_plan, pesos[1] AS salary, pesos[2] AS health_bonus,
    pesos[3] AS tenure_bonus, titled[3] AS pension_fund, upper(status) AS marital_status
FROM written
ORDER BY numrut, marital_status
