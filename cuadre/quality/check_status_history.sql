WITH period AS (
    SELECT numrut_t, id_estcivil, fecini_estcivil AS first_day,
        coalesce(fecter_estcivil, DATE 'infinity') AS last_day
    FROM est_civil
), counted AS (
    SELECT numrut,
        (SELECT count(*) FROM period WHERE numrut_t = numrut AND last_day > DATE '2025-07-15')
            AS current_rows,
        (SELECT count(*) FROM period WHERE numrut_t = numrut AND last_day < first_day)
            AS reversed_rows,
        (SELECT count(*)
         FROM period AS a
         JOIN period AS b ON b.numrut_t = a.numrut_t AND b.id_estcivil > a.id_estcivil
         WHERE a.numrut_t = numrut
            AND greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day))
            AS overlapping_pairs
    FROM trabajador
)
SELECT *
FROM counted
WHERE current_rows <> 1 OR reversed_rows > 0 OR overlapping_pairs > 0
