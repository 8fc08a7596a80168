-- Shipped lines per year and order priority. Lines are added up per order before the join, so that an order
-- with very many lines is one row there, and counting orders needs no DISTINCT.
WITH order_years AS (
    SELECT
        l_orderkey,
        year(l_shipdate) AS ship_year,
        count(*) AS line_count,
        sum(l_quantity) AS quantity,
        count(l_quantity) AS quantities
    FROM TEMP
    GROUP BY l_orderkey, year(l_shipdate)
)
SELECT
    ship_year,
    o_orderpriority,
    sum(line_count) AS line_count,
    count(l_orderkey) AS order_count,
    try_divide(sum(quantity), sum(quantities)) AS avg_quantity
FROM order_years
LEFT JOIN orders ON o_orderkey = l_orderkey
GROUP BY ship_year, o_orderpriority
