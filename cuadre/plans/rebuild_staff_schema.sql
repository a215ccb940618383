WITH worker AS (
    SELECT numrut AS numrut_t, sueldo
    FROM trabajador
    WHERE cod_afp IN (SELECT codigo FROM catalogo WHERE tabla = 'afp')
        AND cod_isapre IN (SELECT codigo FROM catalogo WHERE tabla = 'isapre')
        AND id_escolaridad IN (SELECT codigo FROM catalogo WHERE tabla = 'escolaridad')
        AND (id_ciudad IS NULL
            OR id_ciudad IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna'))
        AND (id_categoria IS NULL
            OR id_categoria IN (SELECT codigo FROM catalogo WHERE tabla = 'categoria'))
), ticket AS (
    FROM comprobante WHERE tipo = 'TICKET'
), loaded(table_name, rows_read, rows_loaded, amount) AS (
    SELECT 'catalogo', count(*), count(*), 0 FROM catalogo
    UNION ALL
    SELECT 'trabajador', (SELECT count(*) FROM trabajador), count(*), sum(sueldo) FROM worker
    UNION ALL
    SELECT 'est_civil', (SELECT count(*) FROM est_civil), count(*), 0
    FROM est_civil SEMI JOIN worker USING (numrut_t)
    WHERE id_estcivil IN (SELECT codigo FROM catalogo WHERE tabla = 'estado_civil')
    UNION ALL
    SELECT 'asignacion_familiar', (SELECT count(numrut_t) FROM persona), count(*), 0
    FROM persona SEMI JOIN worker USING (numrut_t)
    WHERE pnombre <> '' AND appaterno <> '' AND apmaterno <> ''
    UNION ALL
    SELECT 'tickets_concierto', (SELECT count(*) FROM ticket), count(*), sum(total)
    FROM ticket SEMI JOIN worker USING (numrut_t)
    WHERE fecha IS NOT NULL AND total IS NOT NULL AND numrun_cli IS NOT NULL
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_refused,
    coalesce(amount, 0)::BIGINT AS control_total
FROM loaded
