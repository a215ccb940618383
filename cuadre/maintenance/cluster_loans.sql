SELECT date_trunc('month', fecha_termino)::DATE AS due_month, carreraid, count(*) AS loans,
    count(*) FILTER (fecha_entrega > fecha_termino) AS late_loans, count(DISTINCT libroid) AS books
FROM prestamo
LEFT JOIN persona ON numrun = alumnoid
GROUP BY due_month, carreraid
