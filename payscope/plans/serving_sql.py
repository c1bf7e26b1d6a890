"""Reference SQL (DuckDB dialect) stating what the request-scoring, skill and
pay-model queries return."""

from payscope.plans.exploration_sql import CLEANED_RECORDS_CTE, _WS

# Requests de-duplicated, validated, and scored with the deployed model.
SCORED_REQUESTS_CTE = """
dm AS (SELECT * FROM pay_models WHERE is_deployed),
req AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
sk AS (SELECT request_id, unnest(skill_list) AS s FROM req),
bad AS (SELECT request_id, bool_or(s IS NULL) AS null_skill,
               bool_or(s IS NOT NULL AND s NOT IN (SELECT skill FROM skill_vocabulary)) AS unknown_skill
        FROM sk GROUP BY 1),
v AS (
  SELECT r.*, list_filter([
      CASE WHEN r.Job_Title IS NULL OR r.Job_Title NOT IN (SELECT canonical FROM category_rules WHERE field = 'title')
           THEN 'unknown_title' END,
      CASE WHEN r.Location IS NULL OR r.Location NOT IN (SELECT canonical FROM category_rules WHERE field = 'location')
           THEN 'unknown_location' END,
      CASE WHEN r.Education_Level IS NULL
             OR r.Education_Level NOT IN (SELECT canonical FROM category_rules WHERE field = 'education')
           THEN 'unknown_education' END,
      CASE WHEN r.Experience_Years IS NULL OR isnan(r.Experience_Years) THEN 'missing_experience' END,
      CASE WHEN NOT isnan(r.Experience_Years) AND (r.Experience_Years < 0 OR r.Experience_Years > 20)
           THEN 'experience_out_of_range' END,
      CASE WHEN NOT isnan(r.Experience_Years) AND r.Experience_Years % 0.5 <> 0 THEN 'experience_not_half_step' END,
      CASE WHEN coalesce(b.null_skill, false) THEN 'null_skill' END,
      CASE WHEN coalesce(b.unknown_skill, false) THEN 'unknown_skill' END], lambda x: x IS NOT NULL) AS violations
  FROM req r LEFT JOIN bad b USING (request_id)),
valid AS (SELECT * FROM v WHERE len(violations) = 0),
held AS (SELECT DISTINCT request_id, s FROM sk WHERE s IN (SELECT skill FROM skill_vocabulary)),
sw AS (SELECT h.request_id, sum(t.weight) AS w FROM held h
       JOIN pay_model_terms t ON t.kind = 'skill' AND t.term = h.s AND t.model_id = (SELECT model_id FROM dm)
       GROUP BY 1),
scored AS (
  SELECT x.request_id, x.requested_at,
         dm.intercept + dm.per_year * x.Experience_Years + dm.per_year_sq * x.Experience_Years * x.Experience_Years
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = dm.model_id AND t.kind = 'title'
                     AND t.term = x.Job_Title), 0)
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = dm.model_id AND t.kind = 'location'
                     AND t.term = x.Location), 0)
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = dm.model_id AND t.kind = 'education'
                     AND t.term = x.Education_Level), 0)
         + coalesce(sw.w, 0) AS raw_score, dm.mae
  FROM valid x CROSS JOIN dm LEFT JOIN sw USING (request_id)),
gains AS (
  SELECT s.request_id, v.skill, v.skill_pos,
         greatest(s.raw_score + coalesce(t.weight, 0), 300000) - greatest(s.raw_score, 300000) AS gain
  FROM scored s CROSS JOIN skill_vocabulary v
  LEFT JOIN pay_model_terms t ON t.model_id = (SELECT model_id FROM dm) AND t.kind = 'skill' AND t.term = v.skill
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.request_id = s.request_id AND h.s = v.skill)),
top3 AS (
  SELECT * FROM (
    SELECT request_id, skill, gain,
           row_number() OVER (PARTITION BY request_id ORDER BY gain DESC, skill_pos) AS rn
    FROM gains WHERE gain > 1000) WHERE rn <= 3)"""

VALIDATE_SCORE_REQUESTS_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT request_id, violations, len(violations) = 0 AS is_valid FROM v"""

FLOORED_SALARY_SCORE_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT request_id, raw_score, greatest(raw_score, 300000) AS salary_inr FROM scored"""

SKILL_UPLIFT_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT request_id, skill, skill_pos, gain FROM gains WHERE gain > 1000"""

TOP_SKILL_RECOMMENDATIONS_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT request_id, CAST(rn AS INTEGER) AS rank, skill, gain, gain / 100000 AS gain_lpa FROM top3"""

SCORE_REQUEST_BATCH_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT s.request_id, greatest(s.raw_score, 300000) AS salary_inr, greatest(s.raw_score, 300000) / 100000 AS salary_lpa,
       greatest(s.raw_score, 300000) - s.mae AS range_low_inr, greatest(s.raw_score, 300000) + s.mae AS range_high_inr,
       coalesce((SELECT list({'skill': t.skill, 'gain_inr': t.gain} ORDER BY t.rn) FROM top3 t
                 WHERE t.request_id = s.request_id), []) AS recommendations
FROM scored s"""

EXPERIENCE_RESPONSE_CURVE_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT s.request_id, CAST(y AS DOUBLE) AS years,
       greatest(s.raw_score - dm.per_year * x.Experience_Years - dm.per_year_sq * x.Experience_Years * x.Experience_Years
                + dm.per_year * y + dm.per_year_sq * y * y, 300000) / 100000 AS salary_lpa
FROM scored s JOIN valid x USING (request_id) CROSS JOIN dm CROSS JOIN range(0, 21) t(y)"""

REQUEST_DAILY_SUMMARY_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', v.requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE len(v.violations) = 0) AS valid,
       count(*) FILTER (WHERE len(v.violations) > 0) AS invalid,
       avg(CASE WHEN s.raw_score IS NOT NULL THEN greatest(s.raw_score, 300000) END) AS mean_salary_inr
FROM v LEFT JOIN scored s USING (request_id) GROUP BY 1"""

FORMATTED_AMOUNTS_SQL = "WITH " + SCORED_REQUESTS_CTE + """,
f AS (SELECT request_id, greatest(raw_score, 300000) AS s, mae FROM scored)
SELECT request_id, format('{:,}', CAST(trunc(s) AS BIGINT)) AS salary_text,
       format('{:,.0f}', round_even(s - mae, 0)) AS low_text, format('{:,.0f}', round_even(s + mae, 0)) AS high_text,
       format('{:.2f}', s / 100000) AS lpa_text, format('{:.2f}', (s - mae) / 100000) AS low_lpa_text,
       format('{:.2f}', (s + mae) / 100000) AS high_lpa_text
FROM f"""

MODEL_CARD_SQL = """
SELECT model_id, model_name, mae AS mae_inr, mae / 100000 AS mae_lpa, r2, trained_at,
       format('{:,.2f}', mae) AS mae_text
FROM pay_models WHERE is_deployed"""

TITLE_EXPERIENCE_GRID_SQL = """
WITH dm AS (SELECT * FROM pay_models WHERE is_deployed),
t AS (SELECT DISTINCT canonical AS Job_Title FROM category_rules WHERE field = 'title'),
w AS (SELECT kind, term, weight FROM pay_model_terms WHERE model_id = (SELECT model_id FROM dm)),
g AS (SELECT t.Job_Title, CAST(y AS DOUBLE) AS years,
             greatest(dm.intercept + dm.per_year * y + dm.per_year_sq * y * y
               + coalesce((SELECT weight FROM w WHERE kind = 'title' AND term = t.Job_Title), 0)
               + coalesce((SELECT weight FROM w WHERE kind = 'location' AND term = 'Bangalore'), 0)
               + coalesce((SELECT weight FROM w WHERE kind = 'education' AND term = 'Bachelor''s'), 0)
               + coalesce((SELECT sum(weight) FROM w WHERE kind = 'skill' AND term IN ('Python', 'SQL')), 0),
               300000) AS salary_inr
      FROM t CROSS JOIN dm CROSS JOIN range(0, 21) r(y))
SELECT Job_Title, years, salary_inr, salary_inr / 100000 AS salary_lpa FROM g"""

# Cleaned rows with one substring flag per vocabulary skill.
FLAGGED_CTE = CLEANED_RECORDS_CTE + """,
flags AS (
  SELECT c.*, v.skill_pos, v.skill, CAST(contains(lower(c.Skills), lower(v.skill)) AS INTEGER) AS f
  FROM (SELECT row_number() OVER () AS rid, * FROM clean) c CROSS JOIN skill_vocabulary v)"""

TRAINING_ROWS_SQL = "WITH " + FLAGGED_CTE + """
SELECT any_value(profile_id) AS profile_id, any_value(Job_Title) AS Job_Title,
       any_value(Experience_Years) AS Experience_Years, any_value(Education_Level) AS Education_Level,
       any_value(Location) AS Location, list(f ORDER BY skill_pos) AS skill_flags, any_value(Salary_INR) AS Salary_INR
FROM flags GROUP BY rid"""

SKILL_FLAG_COUNTS_SQL = "WITH " + FLAGGED_CTE + """
SELECT skill_pos, skill, CAST(sum(f) AS BIGINT) AS flagged_rows, sum(f) / count(*) AS share
FROM flags GROUP BY skill_pos, skill"""

SKILL_SALARY_PREMIUM_SQL = "WITH " + FLAGGED_CTE + """
SELECT skill_pos, skill, count(*) FILTER (WHERE f = 1) AS rows_with, count(*) FILTER (WHERE f = 0) AS rows_without,
       avg(Salary_LPA) FILTER (WHERE f = 1) AS mean_lpa_with, avg(Salary_LPA) FILTER (WHERE f = 0) AS mean_lpa_without,
       avg(Salary_LPA) FILTER (WHERE f = 1) - avg(Salary_LPA) FILTER (WHERE f = 0) AS premium_lpa
FROM flags GROUP BY skill_pos, skill"""

SKILL_PAIR_COOCCURRENCE_SQL = "WITH " + FLAGGED_CTE + """,
n AS (SELECT count(DISTINCT rid) AS n FROM flags),
s AS (SELECT skill, sum(f) AS k FROM flags GROUP BY skill),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_rows
      FROM flags a JOIN flags b ON a.rid = b.rid AND a.skill_pos < b.skill_pos
      WHERE a.f = 1 AND b.f = 1 GROUP BY 1, 2)
SELECT p.skill_a, p.skill_b, p.both_rows, p.both_rows / n.n AS share,
       (p.both_rows / n.n) / ((sa.k / n.n) * (sb.k / n.n)) AS lift
FROM p, n, s sa, s sb WHERE sa.skill = p.skill_a AND sb.skill = p.skill_b"""

SKILL_TOKEN_FLAGS_SQL = "WITH " + FLAGGED_CTE + f""",
tk AS (SELECT rid, list_transform(string_split(any_value(Skills), ','),
              lambda t: lower(regexp_replace(regexp_replace(t, '^{_WS}+', ''), '{_WS}+$', ''))) AS toks
       FROM flags GROUP BY rid)
SELECT any_value(x.profile_id) AS profile_id, any_value(x.submitted_at) AS submitted_at,
       list(CAST(list_contains(tk.toks, lower(x.skill)) AS INTEGER) ORDER BY x.skill_pos) AS skill_flags,
       bool_or(CAST(list_contains(tk.toks, lower(x.skill)) AS INTEGER) <> x.f) AS differs_from_substring
FROM flags x JOIN tk USING (rid) GROUP BY rid"""

# Every cleaned row scored by every pay model (skills held = substring flags).
SCORED_CLEAN_CTE = FLAGGED_CTE + """,
sw AS (SELECT x.rid, m.model_id, sum(coalesce(t.weight, 0)) AS w
       FROM flags x CROSS JOIN pay_models m
       LEFT JOIN pay_model_terms t ON t.model_id = m.model_id AND t.kind = 'skill' AND t.term = x.skill
       WHERE x.f = 1 GROUP BY 1, 2),
rows AS (SELECT DISTINCT rid, profile_id, Job_Title, Location, Education_Level, Experience_Years, Salary_INR FROM flags),
sc AS (
  SELECT m.model_id, r.rid, r.profile_id, r.Location, r.Salary_INR,
         m.intercept + m.per_year * r.Experience_Years + m.per_year_sq * r.Experience_Years * r.Experience_Years
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = m.model_id AND t.kind = 'title'
                     AND t.term = r.Job_Title), 0)
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = m.model_id AND t.kind = 'location'
                     AND t.term = r.Location), 0)
         + coalesce((SELECT weight FROM pay_model_terms t WHERE t.model_id = m.model_id AND t.kind = 'education'
                     AND t.term = r.Education_Level), 0)
         + coalesce(sw.w, 0) AS prediction
  FROM rows r CROSS JOIN pay_models m LEFT JOIN sw ON sw.rid = r.rid AND sw.model_id = m.model_id)"""

SCORE_CLEAN_PROFILES_SQL = "WITH " + SCORED_CLEAN_CTE + """
SELECT model_id, profile_id, Salary_INR, prediction, Salary_INR - prediction AS residual FROM sc"""

REGRESSION_METRICS_SQL = "WITH " + SCORED_CLEAN_CTE + """
SELECT model_id, count(*) AS n, avg(abs(Salary_INR - prediction)) AS mae,
       sqrt(avg((Salary_INR - prediction) * (Salary_INR - prediction))) AS rmse,
       CASE WHEN var_pop(Salary_INR) > 0
            THEN 1 - sum((Salary_INR - prediction) * (Salary_INR - prediction)) / (var_pop(Salary_INR) * count(*))
            WHEN sum(abs(Salary_INR - prediction)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM sc GROUP BY model_id"""

PAY_MODEL_RESIDUALS_BY_CITY_SQL = "WITH " + SCORED_CLEAN_CTE + """
SELECT model_id, Location, count(*) AS row_count, avg(Salary_INR - prediction) AS mean_residual,
       avg(abs(Salary_INR - prediction)) AS mae
FROM sc GROUP BY model_id, Location"""

SALARY_PREDICTION_RANGE_SQL = "WITH " + SCORED_REQUESTS_CTE + """,
f AS (SELECT request_id, greatest(raw_score, 300000) AS s, mae FROM scored)
SELECT request_id, s AS salary_inr, s - mae AS low_inr, s + mae AS high_inr,
       s / 100000 AS salary_lpa, (s - mae) / 100000 AS low_lpa, (s + mae) / 100000 AS high_lpa
FROM f"""

MISSING_SKILLS_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT x.request_id,
       coalesce((SELECT list(v.skill ORDER BY v.skill_pos) FROM skill_vocabulary v
                 WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.request_id = x.request_id AND h.s = v.skill)),
                []) AS missing
FROM valid x"""

REQUEST_FEATURE_FLAGS_SQL = "WITH " + SCORED_REQUESTS_CTE + """
SELECT x.request_id, x.Job_Title, x.Location, x.Education_Level, x.Experience_Years,
       (SELECT list(CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.request_id = x.request_id AND h.s = v.skill)
                         THEN 1 ELSE 0 END ORDER BY v.skill_pos) FROM skill_vocabulary v) AS skill_flags
FROM valid x"""

RECOMMENDATION_LEADERBOARD_SQL = "WITH " + SCORED_REQUESTS_CTE + """,
agg AS (SELECT t.skill, count(*) FILTER (WHERE rn = 1) AS times_rank1, count(*) FILTER (WHERE rn = 2) AS times_rank2,
               count(*) FILTER (WHERE rn = 3) AS times_rank3, count(*) AS total, avg(gain) AS mean_gain
        FROM top3 t GROUP BY t.skill)
SELECT a.skill, a.times_rank1, a.times_rank2, a.times_rank3, a.total, a.mean_gain,
       CAST(row_number() OVER (ORDER BY a.total DESC, v.skill_pos) AS INTEGER) AS position
FROM agg a JOIN skill_vocabulary v ON v.skill = a.skill"""

SELECT_BEST_MODEL_SQL = "WITH " + SCORED_CLEAN_CTE + """,
m AS (SELECT model_id, avg(abs(Salary_INR - prediction)) AS mae,
             CASE WHEN var_pop(Salary_INR) > 0
                  THEN 1 - sum((Salary_INR - prediction) * (Salary_INR - prediction)) / (var_pop(Salary_INR) * count(*))
                  WHEN sum(abs(Salary_INR - prediction)) = 0 THEN 1.0 ELSE 0.0 END AS r2
      FROM sc GROUP BY model_id),
ranked AS (SELECT m.*, row_number() OVER (ORDER BY m.r2 DESC, m.model_id) AS rn FROM m)
SELECT r.model_id, p.model_name, r.mae, r.r2
FROM ranked r JOIN pay_models p USING (model_id) WHERE r.rn = 1"""

_LATEST_CLEAN_CTE = CLEANED_RECORDS_CTE.replace(
    "FROM salary_records)", "FROM (SELECT DISTINCT ON (profile_id) * FROM salary_records "
                            "ORDER BY profile_id, submitted_at DESC) s)", 1)

PROFILE_SKILL_ADVICE_SQL = "WITH " + _LATEST_CLEAN_CTE + """,
dm AS (SELECT * FROM pay_models WHERE is_deployed),
w AS (SELECT kind, term, weight FROM pay_model_terms WHERE model_id = (SELECT model_id FROM dm)),
held AS (SELECT c.profile_id, v.skill FROM clean c, skill_vocabulary v
         WHERE contains(lower(c.Skills), lower(v.skill))),
base AS (
  SELECT c.profile_id,
         dm.intercept + dm.per_year * c.Experience_Years + dm.per_year_sq * c.Experience_Years * c.Experience_Years
         + coalesce((SELECT weight FROM w WHERE kind = 'title' AND term = c.Job_Title), 0)
         + coalesce((SELECT weight FROM w WHERE kind = 'location' AND term = c.Location), 0)
         + coalesce((SELECT weight FROM w WHERE kind = 'education' AND term = c.Education_Level), 0)
         + coalesce((SELECT sum(w.weight) FROM held h JOIN w ON w.kind = 'skill' AND w.term = h.skill
                     WHERE h.profile_id = c.profile_id), 0) AS raw
  FROM clean c CROSS JOIN dm),
gains AS (
  SELECT b.profile_id, v.skill, v.skill_pos,
         greatest(b.raw + coalesce(ws.weight, 0), 300000) - greatest(b.raw, 300000) AS gain
  FROM base b CROSS JOIN skill_vocabulary v
  LEFT JOIN w ws ON ws.kind = 'skill' AND ws.term = v.skill
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.profile_id = b.profile_id AND h.skill = v.skill))
SELECT profile_id, CAST(rn AS INTEGER) AS rank, skill, gain
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY gain DESC, skill_pos) AS rn
      FROM gains WHERE gain > 1000)
WHERE rn <= 3"""
