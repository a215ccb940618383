SELECT prestamoid AS loan_id,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
        concat(pnombre, ' ', appaterno, ' ', apmaterno),
        '[\pL\pN]+|[^\pL\pN]+')], '') AS student,
    nombre AS course, libroid AS book_id, vunitario::BIGINT AS price,
    fecha_termino AS due_date, fecha_entrega AS return_date,
    date_diff('day', due_date, return_date)::INT AS days_late,
    round(price * days_late * 0.03)::BIGINT AS fine,
    coalesce(porcentaje, 0)::DECIMAL(5, 2) AS rebate_percent,
    round(price * days_late * (100.00 - rebate_percent) * 0.0003)::BIGINT AS net_fine
FROM prestamo
JOIN persona ON numrun = alumnoid
JOIN producto ON codproducto = libroid
JOIN catalogo ON tabla = 'carrera' AND codigo = carreraid
WHERE year(due_date) = 2023 AND days_late > 0
ORDER BY return_date DESC, loan_id, due_date, book_id, student
