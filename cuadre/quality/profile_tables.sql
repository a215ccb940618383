WITH profile(table_name, column_name, found) AS (
    SELECT 'trabajador', * FROM (UNPIVOT (
        SELECT {
            n: count(*), filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*)),
            low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
        } AS "\0"
        FROM trabajador
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'est_civil', * FROM (UNPIVOT (
        SELECT {
            n: count(*), filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*)),
            low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
        } AS "\0"
        FROM est_civil
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'comprobante', * FROM (UNPIVOT (
        SELECT {
            n: count(*), filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*)),
            low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
        } AS "\0"
        FROM comprobante
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'asesoria', * FROM (UNPIVOT (
        SELECT {
            n: count(*), filled: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*)),
            low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
        } AS "\0"
        FROM asesoria
    ) ON COLUMNS(*))
)
SELECT table_name, column_name, found.n AS row_count, found.n - found.filled AS null_count,
    found.kinds AS distinct_count, found.low AS min_value, found.high AS max_value
FROM profile
