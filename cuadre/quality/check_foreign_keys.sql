WITH orphan(child_column, missing_id) AS (
    SELECT 'asesoria.id_profesional', id_profesional
    FROM asesoria ANTI JOIN trabajador USING (id_profesional)
    UNION ALL
    SELECT 'asesoria.cod_empresa', cod_empresa
    FROM asesoria ANTI JOIN empresa USING (cod_empresa)
    UNION ALL
    SELECT 'comprobante.numrun_cli', numrun_cli
    FROM comprobante ANTI JOIN persona ON numrun = numrun_cli
    UNION ALL
    SELECT 'comprobante.numrut_t', numrut_t
    FROM comprobante ANTI JOIN trabajador ON numrut = numrut_t
    UNION ALL
    SELECT 'prestamo.alumnoid', alumnoid
    FROM prestamo ANTI JOIN persona ON numrun = alumnoid
    UNION ALL
    SELECT 'prestamo.libroid', libroid
    FROM prestamo ANTI JOIN producto ON codproducto = libroid
    UNION ALL
    SELECT 'producto.codproducto_rel', child.codproducto_rel
    FROM producto AS child
    ANTI JOIN producto AS parent ON parent.codproducto = child.codproducto_rel
    UNION ALL
    SELECT 'tarjeta.numrun', numrun
    FROM tarjeta ANTI JOIN persona USING (numrun)
    UNION ALL
    SELECT 'trabajador.numrut_sup', child.numrut_sup
    FROM trabajador AS child ANTI JOIN trabajador AS parent ON parent.numrut = child.numrut_sup
)
SELECT child_column, missing_id, count(*) AS row_count
FROM orphan
WHERE missing_id IS NOT NULL
GROUP BY child_column, missing_id
