WITH transactions AS (
    SELECT *, count(*) OVER (PARTITION BY nro_tarjeta, nro_transaccion) > 1 AS conflicts,
        CASE WHEN nro_tarjeta NOT IN (SELECT nro_tarjeta FROM tarjeta) THEN 'no_parent'
            WHEN cod_tptran_tarjeta NOT IN (101, 102, 103)
                OR id_sucursal NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'sucursal')
                THEN 'bad_code'
            ELSE 'loaded' END AS fate
    FROM (SELECT *, count(*) AS times FROM transaccion GROUP BY ALL)
), instalments AS (
    SELECT *, count(*) OVER (PARTITION BY nro_tarjeta, nro_transaccion, nro_cuota) > 1 AS conflicts,
        if(EXISTS (
            FROM transactions AS t WHERE t.fate = 'loaded' AND NOT t.conflicts
                AND t.nro_tarjeta = c.nro_tarjeta AND t.nro_transaccion = c.nro_transaccion
        ), 'loaded', 'no_parent') AS fate
    FROM (SELECT *, count(*) AS times FROM cuota GROUP BY ALL) AS c
), payments AS (
    SELECT *, count(*) OVER (PARTITION BY nro_pago) > 1 AS conflicts,
        if(EXISTS (
            FROM instalments AS i WHERE i.fate = 'loaded' AND NOT i.conflicts
                AND i.nro_tarjeta = p.nro_tarjeta AND i.nro_transaccion = p.nro_transaccion
                AND i.nro_cuota = p.nro_cuota
        ), 'loaded', 'no_parent') AS fate
    FROM (SELECT *, count(*) AS times FROM pago GROUP BY ALL) AS p
), every_row AS (
    SELECT 'transaccion' AS table_name, conflicts, fate, unnest(range(times)) AS nth,
        monto_total_transaccion AS pesos
    FROM transactions
    UNION ALL SELECT 'cuota', conflicts, fate, unnest(range(times)), valor_cuota FROM instalments
    UNION ALL SELECT 'pago', conflicts, fate, unnest(range(times)), monto_pagado FROM payments
)
SELECT table_name,
    CASE WHEN conflicts THEN 'key_conflict' WHEN nth > 0 THEN 'copy' ELSE fate END AS outcome,
    count(*) AS row_count, coalesce(sum(pesos), 0)::BIGINT AS amount
FROM every_row
GROUP BY table_name, outcome
