SELECT *, count(*) OVER (PARTITION BY prestamoid) AS source_rows
FROM prestamo
QUALIFY row_number() OVER (
    PARTITION BY prestamoid
    ORDER BY fecha_entrega DESC NULLS LAST, fecha_termino DESC NULLS LAST,
        fecha_inicio DESC NULLS LAST, libroid DESC NULLS LAST, ejemplarid DESC NULLS LAST,
        empleadoid DESC NULLS LAST, alumnoid DESC NULLS LAST) = 1
