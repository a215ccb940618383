SELECT coalesce(o_orderkey, l_orderkey) AS invoice_id,
    o_totalprice AS header_total,
    count(l_orderkey) AS line_count,
    sum(if(isfinite(l_extendedprice), l_extendedprice, 0)
        * (1 - if(isfinite(l_discount), l_discount, 0))
        * (1 + if(isfinite(l_tax), l_tax, 0))) AS line_total,
    CASE
        WHEN o_orderkey IS NULL THEN 'no_header'
        WHEN l_orderkey IS NULL THEN 'no_lines'
        ELSE 'paired'
    END AS outcome
FROM orders
FULL JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey, l_orderkey, o_totalprice
