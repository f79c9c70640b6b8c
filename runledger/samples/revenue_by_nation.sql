-- Revenue by nation and year. Lines are totalled per order first, so the joins move orders, not lines.
WITH order_totals AS (
  SELECT
    l_orderkey,
    count(*) AS lines,
    sum(l_extendedprice * (1 - l_discount))
      FILTER (WHERE abs(l_extendedprice) < double("inf") AND abs(l_discount) < double("inf")) AS revenue
  FROM lineitem
  GROUP BY l_orderkey
)
SELECT
  n_name,
  year(o_orderdate) AS order_year,
  sum(lines) AS line_count,
  count(*) AS order_count,
  sum(revenue) AS revenue
FROM order_totals
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name, order_year
