SELECT date_trunc('month', fin_asesoria)::DATE AS pay_month, id_profesional,
    count(*) AS jobs, sum(coalesce(honorario, 0))::BIGINT AS fees,
    round(fees * coalesce(terms.porcentaje, 0.00) * 0.01)::BIGINT AS contract_allowance,
    round(fees * coalesce(trade.porcentaje, 0.00) * 0.01)::BIGINT AS profession_allowance,
    contract_allowance + profession_allowance AS total_allowances
FROM asesoria
JOIN trabajador USING (id_profesional)
LEFT JOIN catalogo AS terms ON terms.tabla = 'tipo_contrato' AND terms.codigo = cod_tpcontrato
LEFT JOIN catalogo AS trade ON trade.tabla = 'profesion' AND trade.codigo = cod_profesion
WHERE fin_asesoria IS NOT NULL
GROUP BY pay_month, id_profesional, terms.porcentaje, trade.porcentaje
