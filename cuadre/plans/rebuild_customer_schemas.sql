WITH person AS (
    FROM persona
    WHERE coalesce(estado, '') IN ('A', 'B', '')
        AND (codcomuna IS NULL
            OR codcomuna IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna'))
        AND (cod_prof_ofic IS NULL
            OR cod_prof_ofic IN (SELECT codigo FROM catalogo WHERE tabla = 'profesion'))
        AND (cod_tipo_cliente IS NULL
            OR cod_tipo_cliente IN (SELECT codigo FROM catalogo WHERE tabla = 'tipo_cliente'))
), invoice AS (
    FROM comprobante WHERE tipo = 'FACTURA'
), loaded(table_name, rows_read, rows_loaded, amount) AS (
    SELECT 'persona', (SELECT count(*) FROM persona), count(*), sum(saldo) FROM person
    UNION ALL
    SELECT 'factura', (SELECT count(*) FROM invoice), count(*), sum(total)
    FROM invoice
    WHERE coalesce(estado, '') IN ('EM', 'PA', 'NC', '')
        AND (numrun_cli IS NULL OR numrun_cli IN (SELECT numrun FROM person))
        AND (numrut_t IS NULL OR numrut_t IN (SELECT numrut FROM trabajador))
    UNION ALL
    SELECT 'tarjeta', (SELECT count(*) FROM tarjeta), count(*), sum(cupo_compra)
    FROM tarjeta SEMI JOIN person USING (numrun)
    UNION ALL
    SELECT 'propiedad', (SELECT count(*) FROM propiedad), count(*), sum(valor_arriendo)
    FROM propiedad
    WHERE id_tipo_propiedad IN (SELECT codigo FROM catalogo WHERE tabla = 'tipo_propiedad')
        AND id_comuna IN (SELECT codigo FROM catalogo WHERE tabla = 'comuna')
        AND (numrun_cli IS NULL OR numrun_cli IN (SELECT numrun FROM person))
        AND (numrut_emp IS NULL OR numrut_emp IN (SELECT numrut FROM trabajador))
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_refused,
    coalesce(amount, 0)::BIGINT AS control_total
FROM loaded
