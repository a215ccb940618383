WITH reading AS (
    SELECT 'before' AS stage, estado, saldo FROM persona
    UNION ALL
    SELECT 'after', if(estado = 'A' AND saldo > credito, 'B', estado), saldo FROM persona
)
SELECT stage, estado, count(*) AS customers, sum(coalesce(saldo, 0))::BIGINT AS balance
FROM reading
GROUP BY stage, estado
