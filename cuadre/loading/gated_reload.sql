WITH judged AS (
    SELECT fecha, total,
        fecha IS NULL OR total IS NULL OR numrun_cli IS NULL OR numrut_t IS NULL AS lacks,
        coalesce(estado, '') NOT IN ('', 'EM', 'PA', 'NC') AS unknown_status,
        coalesce(greatest(abs(neto::BIGINT), abs(iva::BIGINT), abs(total::BIGINT)), 0) > 9999999
            AS too_long,
        NOT (lacks OR unknown_status OR too_long) AS sound
    FROM comprobante
), attempts AS (
    SELECT attempt, count(sound) AS rows_offered, coalesce(sum(total), 0)::BIGINT AS offered_total,
        [count(*) FILTER (lacks), count(*) FILTER (unknown_status), count(*) FILTER (too_long)]
            AS broken,
        list_sum(broken) = 0 AS published
    FROM (VALUES (1), (2), (3)) AS turns(attempt)
    LEFT JOIN judged ON attempt = 2 OR sound AND (attempt = 3 OR fecha < DATE '2025-01-01')
    GROUP BY attempt
), live AS (
    SELECT attempt, rows_offered AS live_rows, offered_total AS live_total
    FROM attempts
    WHERE published
)
SELECT attempts.attempt, unnest(['required', 'status', 'digits']) AS rule_name, rows_offered,
    unnest(broken) AS violations, published, live_rows, live_total
FROM attempts
ASOF JOIN live ON attempts.attempt >= live.attempt
