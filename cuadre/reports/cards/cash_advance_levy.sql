WITH advance AS (
    SELECT *, (
        SELECT max(porc_aporte) FROM tramo_aporte
        WHERE monto_transaccion BETWEEN tramo_inf_av_sav AND tramo_sup_av_sav
    ) AS rate
    FROM (SELECT DISTINCT * FROM transaccion WHERE cod_tptran_tarjeta IN (102, 103))
)
SELECT date_trunc('month', fecha_transaccion)::DATE AS levy_month, count(*) AS advances,
    count(*) FILTER (cod_tptran_tarjeta = 103) AS super_advances,
    count(*) FILTER (rate IS NULL) AS unbanded, sum(monto_transaccion)::BIGINT AS amount,
    sum(round(monto_transaccion * 0.01 * coalesce(rate, 0)))::BIGINT AS levy
FROM advance
GROUP BY levy_month
