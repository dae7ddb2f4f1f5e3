WITH prices AS (
    SELECT l_orderkey, l_extendedprice AS price, TRY_CAST(l_extendedprice AS DECIMAL(15, 2)) AS exact_price
    FROM lineitem
), totals AS (
    SELECT l_orderkey,
           CASE WHEN bool_and(CAST(exact_price AS DOUBLE) IS NOT DISTINCT FROM price)
                THEN CAST(sum(exact_price) AS DOUBLE)
                ELSE sum(price)
           END AS total
    FROM prices
    GROUP BY l_orderkey
)
SELECT o_orderkey, o_custkey, o_orderstatus, coalesce(total, o_totalprice) AS o_totalprice, o_orderpriority
FROM orders
LEFT JOIN totals ON o_orderkey = l_orderkey
