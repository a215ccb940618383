WITH cards AS (
    SELECT numrun, year(fecha_solic_tarjeta)::INT AS activity_year FROM tarjeta
), rentals AS (
    SELECT numrun_cli, year(fecini_arriendo)::INT FROM propiedad
), library AS (
    SELECT alumnoid, year(fecha_inicio)::INT FROM prestamo
)
SELECT 'cards_rentals' AS overlap, * FROM (FROM cards INTERSECT FROM rentals)
UNION ALL SELECT 'cards_library', * FROM (FROM cards INTERSECT FROM library)
UNION ALL SELECT 'rentals_library', * FROM (FROM rentals INTERSECT FROM library)
UNION ALL SELECT 'all_three', * FROM (FROM cards INTERSECT FROM rentals INTERSECT FROM library)
