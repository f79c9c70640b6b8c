SELECT
  c_custkey,
  c_name,
  c_mktsegment,
  count(*) AS order_count,
  max(o_orderdate) AS last_order_at,
  sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS total_price
FROM orders
JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate >= TIMESTAMP '2000-01-01' - INTERVAL 8760 HOUR AND o_orderdate < TIMESTAMP '2000-01-01'
GROUP BY ALL
