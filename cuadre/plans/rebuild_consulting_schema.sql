WITH company AS (
    FROM empresa
    WHERE cod_sector IN (SELECT codigo FROM catalogo WHERE tabla = 'sector')
        AND cod_comuna IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna')
), worker AS (
    FROM trabajador
    WHERE cod_profesion IN (SELECT codigo FROM catalogo WHERE tabla = 'profesion')
        AND cod_afp IN (SELECT codigo FROM catalogo WHERE tabla = 'afp')
        AND cod_isapre IN (SELECT codigo FROM catalogo WHERE tabla = 'isapre')
        AND (id_ciudad IS NULL
            OR id_ciudad IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna'))
        AND (cod_tpcontrato IS NULL
            OR cod_tpcontrato IN (SELECT codigo FROM catalogo WHERE tabla = 'tipo_contrato'))
), job AS (
    SELECT min(honorario) AS fee
    FROM asesoria
    SEMI JOIN company USING (cod_empresa)
    SEMI JOIN worker USING (id_profesional)
    WHERE fin_asesoria IS NOT NULL AND honorario <= 1000000
    GROUP BY id_profesional, cod_empresa, inicio_asesoria
), loaded(table_name, rows_read, rows_loaded, amount) AS (
    SELECT 'catalogo', count(*), count(*), 0 FROM catalogo
    UNION ALL
    SELECT 'empresa', (SELECT count(*) FROM empresa), count(*), 0 FROM company
    UNION ALL
    SELECT 'trabajador', (SELECT count(*) FROM trabajador), count(*), sum(sueldo) FROM worker
    UNION ALL
    SELECT 'asesoria', (SELECT count(*) FROM asesoria), count(*), sum(fee) FROM job
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_refused,
    coalesce(amount, 0)::BIGINT AS control_total
FROM loaded
