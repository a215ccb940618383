SELECT id_sucursal, count(*) AS employees, sum(sueldo)::BIGINT AS gross_pay,
    sum(round(sueldo::BIGINT * coalesce(fund.porcentaje, 0) * 0.01))::BIGINT AS pension,
    sum(round(sueldo::BIGINT * coalesce(insurer.porcentaje, 0) * 0.01))::BIGINT AS health,
    gross_pay - pension - health AS net_pay
FROM trabajador
LEFT JOIN catalogo AS fund ON fund.tabla = 'afp' AND fund.codigo = cod_afp
LEFT JOIN catalogo AS insurer ON insurer.tabla = 'isapre' AND insurer.codigo = cod_isapre
GROUP BY id_sucursal
