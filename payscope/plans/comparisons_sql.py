"""Reference SQL (DuckDB dialect) stating what the pay comparisons return."""

from payscope.plans.exploration_sql import CLEANED_RECORDS_CTE
from payscope.plans.profiling_sql import REFRESH_CLEAN_PROFILES_SQL
from payscope.plans.serving_sql import SCORED_REQUESTS_CTE

_BANDED = "WITH " + CLEANED_RECORDS_CTE + """,
b AS (SELECT *, CAST(5 * floor(Experience_Years / 5) AS INTEGER) AS band FROM clean)"""


def _like_for_like(attribute: str, column: str, other: str, another: str) -> str:
    return f"""
SELECT '{attribute}' AS attribute, {column} AS value, count(*) AS row_count, avg(Salary_LPA) AS mean_lpa,
       avg(e) AS expected_lpa, CASE WHEN avg(e) <> 0 THEN avg(Salary_LPA) / avg(e) END AS pay_index
FROM (SELECT *, avg(Salary_LPA) OVER (PARTITION BY {other}, {another}, band) AS e FROM b) GROUP BY {column}"""


LIKE_FOR_LIKE_PAY_SQL = _BANDED + " UNION ALL ".join([
    _like_for_like("title", "Job_Title", "Location", "Education_Level"),
    _like_for_like("location", "Location", "Job_Title", "Education_Level"),
    _like_for_like("education", "Education_Level", "Job_Title", "Location"),
])

REQUEST_PEER_SALARIES_SQL = "WITH profiles AS (" + REFRESH_CLEAN_PROFILES_SQL + ")," + SCORED_REQUESTS_CTE + """
SELECT s.request_id, greatest(any_value(s.raw_score), 300000) / 100000 AS salary_lpa, count(p.profile_id) AS peer_count,
       quantile_cont(p.Salary_LPA, 0.25) AS q1_lpa, quantile_cont(p.Salary_LPA, 0.5) AS median_lpa,
       quantile_cont(p.Salary_LPA, 0.75) AS q3_lpa
FROM scored s JOIN valid v USING (request_id)
LEFT JOIN profiles p ON p.Job_Title = v.Job_Title AND p.Location = v.Location AND p.Education_Level = v.Education_Level
  AND abs(p.Experience_Years - v.Experience_Years) <= 1
GROUP BY s.request_id"""

SKILL_PREMIUM_BY_TITLE_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT c.Job_Title, v.skill_pos, v.skill, count(*) FILTER (WHERE h) AS rows_with, count(*) FILTER (WHERE NOT h) AS rows_without,
       avg(Salary_LPA) FILTER (WHERE h) AS mean_lpa_with, avg(Salary_LPA) FILTER (WHERE NOT h) AS mean_lpa_without,
       avg(Salary_LPA) FILTER (WHERE h) - avg(Salary_LPA) FILTER (WHERE NOT h) AS premium_lpa
FROM clean c CROSS JOIN skill_vocabulary v CROSS JOIN LATERAL (SELECT contains(lower(c.Skills), lower(v.skill)) AS h) x
GROUP BY ALL"""

OUTLIER_SCREEN_BY_CITY_SQL = _BANDED + """,
m AS (SELECT Job_Title, Location, band, count(*) AS n, median(Salary_INR) AS med FROM b WHERE Salary_INR > 0 GROUP BY ALL),
j AS (SELECT b.*, coalesce(n, 0) AS n, med, CASE WHEN Salary_INR <= 0 THEN 'nonpositive' WHEN Salary_INR >= 5 * med THEN 'too_high'
             WHEN 5 * Salary_INR <= med THEN 'too_low' END AS reason
      FROM b LEFT JOIN m USING (Job_Title, Location, band))
SELECT profile_id, submitted_at, Job_Title, Location, band AS band_start, Salary_INR, n AS group_rows, med AS group_median_inr, reason
FROM j WHERE reason IS NOT NULL"""
