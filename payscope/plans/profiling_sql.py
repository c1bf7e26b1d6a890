"""Reference SQL (DuckDB dialect) stating what the profiling queries return."""

from payscope.plans.exploration_sql import CLEANED_RECORDS_CTE, RAW_RECORDS_CTE, _WS, _canon, _norm

PREVIEW_ROWS_SQL = """
SELECT profile_id, Job_Title, Experience_Years, Education_Level, Location, Skills, Salary_INR,
       submitted_at, received_at
FROM salary_records ORDER BY profile_id, submitted_at LIMIT 5"""

TABLE_SHAPE_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT 'raw' AS stage, (SELECT count(*) FROM salary_records) AS row_count, 9 AS column_count
UNION ALL SELECT 'labelled', (SELECT count(*) FROM labelled), 9
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean), 9"""

_RAW_COLS = [("profile_id", "bigint"), ("Job_Title", "string"), ("Experience_Years", "double"),
             ("Education_Level", "string"), ("Location", "string"), ("Skills", "string"),
             ("Salary_INR", "double"), ("submitted_at", "timestamp"), ("received_at", "timestamp")]

COLUMN_INFO_SQL = "WITH " + RAW_RECORDS_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS present_count FROM raw"
    for i, (c, t) in enumerate(_RAW_COLS))

_CLEAN_COLS = ["profile_id", "Job_Title", "Experience_Years", "Education_Level", "Location", "Skills",
               "Salary_INR", "Salary_LPA", "submitted_at"]

NULL_COUNTS_SQL = "WITH " + CLEANED_RECORDS_CTE + "\n" + "\nUNION ALL ".join(
    [f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) - count({c}) AS missing_count FROM raw"
     for c, _ in _RAW_COLS]
    + [f"SELECT 'clean', '{c}', count(*) - count({c}) FROM clean" for c in _CLEAN_COLS])

_SPELLINGS = """
sp AS (SELECT 'job_title' AS field, Job_Title AS raw_value, count(*) AS row_count FROM salary_records GROUP BY 2
       UNION ALL SELECT 'location', Location, count(*) FROM salary_records GROUP BY 2
       UNION ALL SELECT 'education', Education_Level, count(*) FROM salary_records GROUP BY 2)"""

RAW_SPELLING_MAP_SQL = "WITH " + _SPELLINGS + f"""
SELECT field, raw_value,
       CASE field WHEN 'job_title' THEN {_canon('raw_value', 'title')}
                  WHEN 'location' THEN {_canon('raw_value', 'location')}
                  ELSE {_canon('raw_value', 'education')} END AS canonical,
       row_count
FROM sp"""

DEFAULT_MAPPED_VALUES_SQL = "WITH " + _SPELLINGS + f""",
f AS (SELECT 'job_title' AS field, 'title' AS rf UNION ALL SELECT 'location', 'location'
      UNION ALL SELECT 'education', 'education')
SELECT sp.field, sp.raw_value,
       (SELECT canonical FROM category_rules r WHERE r.field = f.rf AND r.keyword IS NULL
        ORDER BY rule_order LIMIT 1) AS canonical,
       sp.row_count
FROM sp JOIN f ON f.field = sp.field
WHERE sp.raw_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_rules r WHERE r.field = f.rf AND r.keyword IS NOT NULL
                  AND contains({_norm('sp.raw_value')}, r.keyword))"""

FILL_VALUES_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT med AS median_experience, edu AS mode_education, loc AS mode_location,
       'Python, SQL' AS default_skills FROM fills"""

CLEAN_SALARY_RECORDS_SQL = "WITH " + CLEANED_RECORDS_CTE + "\nSELECT * FROM clean"

DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM salary_records),
v AS (SELECT profile_id, submitted_at, count(*) AS copies FROM r GROUP BY 1, 2),
l AS (SELECT profile_id, max(submitted_at) AS latest FROM r GROUP BY 1)
SELECT 'missing_salary' AS "check", count(*) FILTER (WHERE Salary_INR IS NULL) AS flagged_rows FROM r
UNION ALL SELECT 'nan_salary', count(*) FILTER (WHERE isnan(Salary_INR)) FROM r
UNION ALL SELECT 'nonpositive_salary', count(*) FILTER (WHERE NOT isnan(Salary_INR) AND Salary_INR <= 0) FROM r
UNION ALL SELECT 'missing_experience', count(*) FILTER (WHERE Experience_Years IS NULL) FROM r
UNION ALL SELECT 'nan_experience', count(*) FILTER (WHERE isnan(Experience_Years)) FROM r
UNION ALL SELECT 'experience_out_of_range', count(*) FILTER (WHERE NOT isnan(Experience_Years)
                 AND (Experience_Years < 0 OR Experience_Years > 50)) FROM r
UNION ALL SELECT 'missing_title', count(*) FILTER (WHERE Job_Title IS NULL) FROM r
UNION ALL SELECT 'blank_title', count(*) FILTER (WHERE regexp_replace(regexp_replace(Job_Title,
                 '^{_WS}+', ''), '{_WS}+$', '') = '') FROM r
UNION ALL SELECT 'missing_location', count(*) FILTER (WHERE Location IS NULL) FROM r
UNION ALL SELECT 'missing_education', count(*) FILTER (WHERE Education_Level IS NULL) FROM r
UNION ALL SELECT 'missing_skills', count(*) FILTER (WHERE Skills IS NULL) FROM r
UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM v
UNION ALL SELECT 'older_version', coalesce(sum(copies) FILTER (WHERE v.submitted_at < l.latest), 0)
          FROM v JOIN l USING (profile_id)
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 48 HOURS) FROM r"""

PROFILE_VERSION_CHANGES_SQL = "WITH " + RAW_RECORDS_CTE + """,
d AS (SELECT DISTINCT profile_id, submitted_at, Salary_INR, Experience_Years, Skills FROM raw),
l AS (SELECT *, lag(submitted_at) OVER w AS prev_ts, lag(Salary_INR) OVER w AS prev_sal,
             lag(Experience_Years) OVER w AS prev_exp, lag(Skills) OVER w AS prev_skills
      FROM d WINDOW w AS (PARTITION BY profile_id ORDER BY submitted_at))
SELECT profile_id, submitted_at, prev_ts AS previous_submitted_at, Salary_INR - prev_sal AS salary_change,
       Experience_Years - prev_exp AS experience_change, Skills IS DISTINCT FROM prev_skills AS skills_changed
FROM l WHERE prev_ts IS NOT NULL"""

UPSERT_LATEST_PROFILES_SQL = "WITH " + RAW_RECORDS_CTE + """
SELECT DISTINCT ON (profile_id) profile_id, Job_Title, Experience_Years, Education_Level, Location, Skills,
       Salary_INR, submitted_at, received_at
FROM raw ORDER BY profile_id, submitted_at DESC"""

REFRESH_CLEAN_PROFILES_SQL = "WITH " + CLEANED_RECORDS_CTE.replace(
    "FROM salary_records)", "FROM (SELECT DISTINCT ON (profile_id) * FROM salary_records "
                            "ORDER BY profile_id, submitted_at DESC) s)", 1) + "\nSELECT * FROM clean"
