WITH measured(table_name, column_name, row_id, actual_size, declared_size) AS (
    SELECT 'trabajador', 'nombre', numrut, strlen(nombre), 25
    FROM trabajador
    UNION ALL
    SELECT 'trabajador', 'appaterno', numrut, strlen(appaterno), 20
    FROM trabajador
    UNION ALL
    SELECT 'trabajador', 'apmaterno', numrut, strlen(apmaterno), 20
    FROM trabajador
    UNION ALL
    SELECT 'trabajador', 'direccion', numrut, strlen(direccion), 35
    FROM trabajador
    UNION ALL
    SELECT 'trabajador', 'sueldo', numrut, len(abs(sueldo::BIGINT)::TEXT), 7
    FROM trabajador
    UNION ALL
    SELECT 'producto', 'descripcion', codproducto, strlen(descripcion), 40
    FROM producto
    UNION ALL
    SELECT 'producto', 'vunitario', codproducto, len(abs(vunitario::BIGINT)::TEXT), 8
    FROM producto
    UNION ALL
    SELECT 'producto', 'totalstock', codproducto, len(abs(totalstock::BIGINT)::TEXT), 5
    FROM producto
    UNION ALL
    SELECT 'empresa', 'nombre_empresa', cod_empresa, strlen(nombre_empresa), 40
    FROM empresa
    UNION ALL
    SELECT 'comprobante', 'neto', folio, len(abs(neto::BIGINT)::TEXT), 7
    FROM comprobante
    UNION ALL
    SELECT 'comprobante', 'iva', folio, len(abs(iva::BIGINT)::TEXT), 7
    FROM comprobante
    UNION ALL
    SELECT 'comprobante', 'total', folio, len(abs(total::BIGINT)::TEXT), 7
    FROM comprobante
)
SELECT * REPLACE (actual_size::INT AS actual_size)
FROM measured
WHERE actual_size > declared_size
