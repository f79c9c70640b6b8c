WITH dated AS (
  SELECT o_custkey, o_orderdate, date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE AS cohort_month
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), cohorts AS (
  SELECT cohort_month, count(DISTINCT o_custkey) AS size FROM dated GROUP BY ALL
)
SELECT
  cohort_month,
  date_diff('month', cohort_month, o_orderdate::DATE)::INTEGER AS months_since,
  count(*) AS order_count,
  count(DISTINCT o_custkey) AS customers,
  count(DISTINCT o_custkey) / any_value(size) AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY ALL
