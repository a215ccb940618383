SELECT date_trunc('month', fin_asesoria)::DATE AS fee_month, cod_empresa,
    count(*) AS jobs, count(DISTINCT id_profesional) AS professionals,
    sum(fee)::BIGINT AS total_fees,
    (sign(total_fees) * ((2 * abs(total_fees) + jobs) // (2 * jobs)))::BIGINT AS mean_fee,
    min(fee) AS min_fee, max(fee) AS max_fee
FROM (SELECT *, coalesce(honorario, 0) AS fee FROM asesoria)
WHERE fin_asesoria IS NOT NULL
GROUP BY fee_month, cod_empresa
