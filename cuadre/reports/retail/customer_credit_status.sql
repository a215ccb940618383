SELECT numrun,
    lpad(numrun || '-' || dvrun, 12, '*') AS rut,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat(pnombre, ' ', appaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS name,
    coalesce(telefono::VARCHAR, 'Sin teléfono') AS phone,
    coalesce(codcomuna::VARCHAR, 'Sin comuna') AS district,
    estado AS status,
    CASE
        WHEN 2 * saldo::BIGINT < credito
            THEN replace(format('Bueno ( ${:,})', credito::BIGINT - saldo), ',', '.')
        WHEN 5 * saldo::BIGINT <= 4 * credito::BIGINT
            THEN replace(format('Regular ( ${:,})', saldo), ',', '.')
        ELSE 'Critico'
    END AS rating,
    if(contains(mail, '@'), nullif(upper(regexp_replace(mail, '^[^@]*@', '')), ''),
        'Correo no registrado') AS mail_domain
FROM persona
WHERE estado = 'A' AND credito > 0
ORDER BY name, numrun
