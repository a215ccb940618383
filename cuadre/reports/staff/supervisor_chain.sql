WITH RECURSIVE under_top(numrut, chain_status, top_numrut, depth) AS (
    SELECT numrut, if(numrut_sup IS NULL, 'ok', 'broken'), numrut, 0
    FROM trabajador
    WHERE numrut_sup IS NULL OR numrut_sup NOT IN (SELECT numrut FROM trabajador)
    UNION ALL
    SELECT worker.numrut, chain_status, top_numrut, depth + 1
    FROM under_top
    JOIN trabajador AS worker ON worker.numrut_sup = under_top.numrut
)
SELECT numrut, coalesce(chain_status, 'cycle') AS chain_status, top_numrut, depth
FROM trabajador
LEFT JOIN under_top USING (numrut)
