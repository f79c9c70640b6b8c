-- A daily digest of submissions; every run creates its own two tables, so it never sees an earlier run's rows.
SET spark.sql.parquet.compression.codec = zstd;

CREATE TABLE distinct_runs_${runledger.run} USING parquet AS
SELECT DISTINCT * FROM job_runs;

CREATE TABLE daily_job_runs_${runledger.run} USING parquet AS
SELECT CAST(submitted_at AS DATE) AS run_date, job_name, count(*) AS runs
FROM distinct_runs_${runledger.run}
GROUP BY ALL;

SELECT
  run_date,
  count(*) AS jobs,
  sum(runs) AS runs,
  min_by(job_name, struct(-runs, job_name)) AS busiest_job,
  max(runs) AS busiest_runs
FROM daily_job_runs_${runledger.run}
GROUP BY run_date;
