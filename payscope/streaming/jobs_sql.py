"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

After every file has been processed, each stream's stored result equals a
batch query over the whole table; these state it.
"""

from payscope.plans.exploration_sql import _canon
from payscope.plans.serving_sql import SCORE_REQUEST_BATCH_SQL

STREAM_INGEST_SALARY_RECORDS_SQL = """
SELECT DISTINCT ON (profile_id, submitted_at) profile_id, Job_Title,
       CASE WHEN isnan(Experience_Years) THEN NULL ELSE Experience_Years END AS Experience_Years,
       Education_Level, Location, Skills,
       CASE WHEN isnan(Salary_INR) THEN NULL ELSE Salary_INR END AS Salary_INR, submitted_at, received_at
FROM salary_records"""

STREAM_DAILY_SUBMISSION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (profile_id, submitted_at) * FROM salary_records
           WHERE NOT (received_at > submitted_at + INTERVAL 48 HOURS))
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, {_canon('Location', 'location')} AS Location,
       count(*) AS submissions,
       count(*) FILTER (WHERE Salary_INR IS NOT NULL AND NOT isnan(Salary_INR)) AS with_salary
FROM d GROUP BY 1, 2"""

STREAM_CITY_RUNNING_SALARY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (profile_id, submitted_at) * FROM salary_records
           WHERE Salary_INR IS NOT NULL AND NOT isnan(Salary_INR))
SELECT {_canon('Location', 'location')} AS Location, count(*) AS row_count, avg(Salary_INR) AS mean_salary_inr,
       max(Salary_INR) AS max_salary_inr, max(received_at) AS last_received_at
FROM d GROUP BY 1"""

STREAM_SCORE_REQUESTS_SQL = SCORE_REQUEST_BATCH_SQL
