SELECT codproducto,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        descripcion,
        '[\pL\pN]+|[^\pL\pN]+')], '') AS description,
    concat(replace(rtrim(valorcompradolar::VARCHAR, '0'), '.', ','), ' USD') AS cost_usd,
    coalesce(
        replace(format('${:,} PESOS', round(valorcompradolar * 947.35)::BIGINT), ',', '.'),
        'Sin registro') AS cost_pesos,
    totalstock AS stock,
    CASE
        WHEN totalstock > 60 THEN 'OK'
        WHEN totalstock >= 40 THEN '¡Reabastecer pronto!'
        WHEN totalstock IS NOT NULL THEN '¡ALERTA stock muy bajo!'
        ELSE 'Sin registro'
    END AS alert,
    if(totalstock > 80,
        concat('$', replace(format('{:,}', round(vunitario * 0.9)::BIGINT), ',', '.')),
        'N/A') AS offer
FROM producto
WHERE contains(upper(descripcion), 'ZAPATO') AND upper(procedencia) = 'I'
ORDER BY codproducto DESC
