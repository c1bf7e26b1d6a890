"""Reference SQL (DuckDB dialect) stating what the monitoring queries return."""

from payscope.plans.exploration_sql import RAW_RECORDS_CTE
from payscope.plans.serving_sql import SCORED_CLEAN_CTE

MONITOR_PAY_MODELS_SQL = "WITH " + SCORED_CLEAN_CTE + """,
once AS (SELECT min(rid) AS rid, submitted_at FROM flags GROUP BY profile_id, submitted_at),
later AS (
  SELECT m.model_id, CAST(date_trunc('month', CAST(timezone('UTC', o.submitted_at) AS DATE)) AS DATE) AS month,
         sc.Salary_INR - sc.prediction AS residual, m.mae AS published
  FROM sc JOIN once o USING (rid) JOIN pay_models m USING (model_id) WHERE o.submitted_at > m.trained_at)
SELECT model_id, month, count(*) AS row_count, avg(abs(residual)) AS mae, median(abs(residual)) AS median_error,
       avg(residual) AS mean_residual, any_value(published) AS published_mae,
       avg(CAST(abs(residual) <= published AS INTEGER)) AS within_mae
FROM later GROUP BY model_id, month"""

SKILL_ADVICE_OUTCOMES_SQL = "WITH " + RAW_RECORDS_CTE + """,
versions AS (SELECT DISTINCT ON (profile_id, submitted_at) * FROM raw),
pairs AS (
  SELECT Salary_INR - lag(Salary_INR) OVER w AS raise, lower(Skills) AS now, lower(lag(Skills) OVER w) AS before
  FROM versions WINDOW w AS (PARTITION BY profile_id ORDER BY submitted_at)),
lacking AS (
  SELECT v.skill, p.raise, contains(p.now, lower(v.skill)) AS gained FROM pairs p CROSS JOIN skill_vocabulary v
  WHERE p.raise IS NOT NULL AND p.now IS NOT NULL AND NOT contains(p.before, lower(v.skill))),
medians AS (
  SELECT skill, count(*) FILTER (WHERE gained) AS g, count(*) FILTER (WHERE NOT gained) AS o,
         median(raise) FILTER (WHERE gained) AS mg, median(raise) FILTER (WHERE NOT gained) AS mo
  FROM lacking GROUP BY skill)
SELECT v.skill_pos, v.skill, coalesce(g, 0) AS gained_pairs, coalesce(o, 0) AS other_pairs,
       mg AS median_raise_gained, mo AS median_raise_other, mg - mo AS observed_gain,
       coalesce((SELECT any_value(t.weight) FROM pay_model_terms t JOIN pay_models m USING (model_id)
                 WHERE m.is_deployed AND t.kind = 'skill' AND t.term = v.skill), 0) AS promised_gain
FROM skill_vocabulary v LEFT JOIN medians USING (skill)"""
