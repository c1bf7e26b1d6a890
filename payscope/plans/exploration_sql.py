"""Reference SQL (DuckDB dialect) stating what the exploration queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare with the Spark results. ``CLEANED_RECORDS_CTE`` is the
cleaning written as plain SQL: label drop, exact median and modal fills,
keyword canonicalisation by lowest matching rule order, salary in lakhs.
"""

# Characters stripped from both ends of text before keyword matching.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '^{_WS}+', ''), '{_WS}+$', ''))"


def _canon(col: str, fld: str) -> str:
    return (
        f"(SELECT r.canonical FROM category_rules r WHERE r.field = '{fld}' AND "
        f"(r.keyword IS NULL OR contains({_norm(col)}, r.keyword)) "
        f"ORDER BY r.rule_order, r.canonical LIMIT 1)"
    )


RAW_RECORDS_CTE = """
raw AS (
  SELECT profile_id, Job_Title,
         CASE WHEN isnan(Experience_Years) THEN NULL ELSE Experience_Years END AS Experience_Years,
         Education_Level, Location, Skills,
         CASE WHEN isnan(Salary_INR) THEN NULL ELSE Salary_INR END AS Salary_INR,
         submitted_at, received_at
  FROM salary_records)"""

CLEANED_RECORDS_CTE = RAW_RECORDS_CTE + f""",
labelled AS (SELECT * FROM raw WHERE Salary_INR IS NOT NULL),
fills AS (
  SELECT (SELECT median(Experience_Years) FROM labelled) AS med,
         (SELECT Education_Level FROM labelled WHERE Education_Level IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, Education_Level LIMIT 1) AS edu,
         (SELECT Location FROM labelled WHERE Location IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, Location LIMIT 1) AS loc),
filled AS (
  SELECT l.profile_id, l.Job_Title, coalesce(l.Experience_Years, f.med) AS Experience_Years,
         coalesce(l.Education_Level, f.edu) AS Education_Level, coalesce(l.Location, f.loc) AS Location,
         coalesce(l.Skills, 'Python, SQL') AS Skills, l.Salary_INR, l.submitted_at
  FROM labelled l, fills f),
clean AS (
  SELECT profile_id, {_canon('Job_Title', 'title')} AS Job_Title, Experience_Years,
         {_canon('Education_Level', 'education')} AS Education_Level,
         {_canon('Location', 'location')} AS Location, Skills, Salary_INR,
         Salary_INR / 100000 AS Salary_LPA, submitted_at
  FROM filled)"""


CLEANED_RECORDS_SQL = "WITH " + CLEANED_RECORDS_CTE + "\nSELECT * FROM clean"

CITY_MEAN_SALARY_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT Location, count(*) AS row_count, avg(Salary_LPA) AS mean_salary_lpa,
       CAST(row_number() OVER (ORDER BY avg(Salary_LPA), Location) AS INTEGER) AS rank
FROM clean GROUP BY Location"""

CITY_TITLE_MEAN_SALARY_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT Location, Job_Title, count(*) AS row_count, avg(Salary_LPA) AS mean_lpa,
       quantile_cont(Salary_LPA, 0.5) AS median_lpa,
       CAST(row_number() OVER (PARTITION BY Location ORDER BY avg(Salary_LPA) DESC, Job_Title) AS INTEGER)
         AS title_rank_in_city
FROM clean GROUP BY Location, Job_Title"""

EXPERIENCE_BAND_SALARY_QUANTILES_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT CAST(5 * floor(Experience_Years / 5) AS INTEGER) AS band_start, count(*) AS row_count,
       quantile_cont(Salary_LPA, 0.25) AS q1, quantile_cont(Salary_LPA, 0.5) AS median,
       quantile_cont(Salary_LPA, 0.75) AS q3, avg(Salary_LPA) AS mean_lpa
FROM clean GROUP BY 1"""

MONTHLY_TITLE_SALARY_TREND_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
m AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS month, Job_Title,
         count(*) AS row_count, quantile_cont(Salary_LPA, 0.5) AS median_lpa, avg(Salary_LPA) AS mean_lpa
  FROM clean GROUP BY 1, 2)
SELECT a.month, a.Job_Title, a.row_count, a.median_lpa, a.mean_lpa,
       a.median_lpa - b.median_lpa AS change_from_previous
FROM m a LEFT JOIN m b ON b.Job_Title = a.Job_Title AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

SALARY_HISTOGRAM_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
r AS (SELECT min(Salary_LPA) AS lo0, max(Salary_LPA) AS hi0 FROM clean),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 30) AS lower, lo + i * ((hi - lo) / 30) AS upper
      FROM e, range(1, 31) t(i))
SELECT b.bin, b.lower, b.upper,
       count(c.Salary_LPA) AS row_count
FROM b LEFT JOIN clean c
  ON c.Salary_LPA >= b.lower AND (c.Salary_LPA < b.upper OR b.bin = 30)
GROUP BY b.bin, b.lower, b.upper"""

SALARY_DENSITY_CURVE_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
s AS (SELECT count(*) AS n, stddev_samp(Salary_LPA) AS sd, min(Salary_LPA) AS lo, max(Salary_LPA) AS hi FROM clean),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi, CAST(j AS INTEGER) AS point_index,
             lo + j * ((hi - lo) / 199) AS g
      FROM s, range(0, 200) t(j) WHERE sd > 0)
SELECT p.point_index, p.g AS salary_lpa,
       sum(exp(-0.5 * pow((p.g - c.Salary_LPA) / p.h, 2))) / (sqrt(2 * pi()) * p.n * p.h) AS density,
       sum(exp(-0.5 * pow((p.g - c.Salary_LPA) / p.h, 2))) / (sqrt(2 * pi()) * p.n * p.h)
         * p.n * (p.hi - p.lo) / 30 AS scaled_count
FROM p, clean c GROUP BY p.point_index, p.g, p.n, p.h, p.hi, p.lo"""

EXPERIENCE_SALARY_POINTS_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT profile_id, Experience_Years, Salary_LPA FROM clean"""

EXPERIENCE_SALARY_TREND_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT count(*) AS n,
       CASE WHEN regr_sxx(Salary_LPA, Experience_Years) > 0 THEN regr_slope(Salary_LPA, Experience_Years) END AS slope,
       CASE WHEN regr_sxx(Salary_LPA, Experience_Years) > 0 THEN regr_intercept(Salary_LPA, Experience_Years) END AS intercept,
       CASE WHEN regr_sxx(Salary_LPA, Experience_Years) > 0 AND regr_syy(Salary_LPA, Experience_Years) > 0
            THEN pow(corr(Salary_LPA, Experience_Years), 2) END AS r2
FROM clean"""

TREND_CONFIDENCE_BAND_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
s AS (SELECT count(*) AS n, avg(Experience_Years) AS xbar, avg(Salary_LPA) AS ybar,
             regr_sxx(Salary_LPA, Experience_Years) AS sxx, regr_syy(Salary_LPA, Experience_Years) AS syy,
             regr_sxy(Salary_LPA, Experience_Years) AS sxy, min(Experience_Years) AS xmin, max(Experience_Years) AS xmax
      FROM clean),
g AS (SELECT *, CAST(i AS INTEGER) AS point_index, xmin + i * (xmax - xmin) / 99 AS x,
             sxy / sxx AS slope, sqrt((syy - sxy * sxy / sxx) / (n - 2)) AS s
      FROM s, range(0, 100) t(i) WHERE sxx > 0 AND n >= 3)
SELECT point_index, x AS experience_years, ybar - slope * xbar + slope * x AS fitted,
       ybar - slope * xbar + slope * x - 1.96 * s * sqrt(1.0 / n + (x - xbar) * (x - xbar) / sxx) AS lower,
       ybar - slope * xbar + slope * x + 1.96 * s * sqrt(1.0 / n + (x - xbar) * (x - xbar) / sxx) AS upper
FROM g"""


def _box_stats_sql(key: str) -> str:
    return "WITH " + CLEANED_RECORDS_CTE + f""",
q AS (SELECT {key} AS k, quantile_cont(Salary_LPA, 0.25) AS q1, quantile_cont(Salary_LPA, 0.5) AS median,
             quantile_cont(Salary_LPA, 0.75) AS q3 FROM clean GROUP BY 1)
SELECT q.k AS {key}, count(*) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(c.Salary_LPA) FILTER (WHERE c.Salary_LPA >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(c.Salary_LPA) FILTER (WHERE c.Salary_LPA <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE c.Salary_LPA < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR c.Salary_LPA > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM clean c JOIN q ON c.{key} = q.k GROUP BY q.k, q.q1, q.median, q.q3"""


TITLE_SALARY_BOX_STATS_SQL = _box_stats_sql("Job_Title")
EDUCATION_SALARY_BOX_STATS_SQL = _box_stats_sql("Education_Level")

SALARY_BOX_OUTLIERS_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
q AS (SELECT 'job_title' AS grouping, Job_Title AS v, quantile_cont(Salary_LPA, 0.25) AS q1,
             quantile_cont(Salary_LPA, 0.75) AS q3 FROM clean GROUP BY 2
      UNION ALL
      SELECT 'education', Education_Level, quantile_cont(Salary_LPA, 0.25),
             quantile_cont(Salary_LPA, 0.75) FROM clean GROUP BY 2),
rows AS (SELECT 'job_title' AS grouping, Job_Title AS v, profile_id, submitted_at, Salary_LPA FROM clean
         UNION ALL
         SELECT 'education', Education_Level, profile_id, submitted_at, Salary_LPA FROM clean)
SELECT r.grouping, r.v AS group_value, r.profile_id, r.submitted_at, r.Salary_LPA
FROM rows r JOIN q ON q.grouping = r.grouping AND q.v = r.v
WHERE r.Salary_LPA < q.q1 - 1.5 * (q.q3 - q.q1) OR r.Salary_LPA > q.q3 + 1.5 * (q.q3 - q.q1)"""

_TOKENS = f"""
tokens AS (
  SELECT c.profile_id, c.submitted_at, CAST(t.pos AS INTEGER) AS token_pos,
         regexp_replace(regexp_replace(t.piece, '^{_WS}+', ''), '{_WS}+$', '') AS token
  FROM clean c, LATERAL (SELECT unnest(string_split(c.Skills, ',')) AS piece,
                                unnest(range(1, len(string_split(c.Skills, ',')) + 1)) AS pos) t)"""

SKILL_TOKENS_SQL = "WITH " + CLEANED_RECORDS_CTE + "," + _TOKENS + """
SELECT profile_id, submitted_at, token_pos, token FROM tokens"""

SKILL_TOKEN_FREQUENCY_SQL = "WITH " + CLEANED_RECORDS_CTE + "," + _TOKENS + """
SELECT token, count(*) AS mentions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank
FROM tokens GROUP BY token"""

CATEGORY_VALUE_COUNTS_SQL = "WITH " + CLEANED_RECORDS_CTE + """,
v AS (SELECT 'job_title' AS field, Job_Title AS value FROM clean
      UNION ALL SELECT 'location', Location FROM clean
      UNION ALL SELECT 'education', Education_Level FROM clean)
SELECT field, value, count(*) AS row_count,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM v GROUP BY field, value"""

EMPIRICAL_EXPERIENCE_CURVE_SQL = "WITH " + CLEANED_RECORDS_CTE + """
SELECT Job_Title, CAST(floor(Experience_Years) AS INTEGER) AS years, count(*) AS row_count,
       quantile_cont(Salary_LPA, 0.5) AS median_lpa, avg(Salary_LPA) AS mean_lpa
FROM clean GROUP BY 1, 2"""

UNMATCHED_SKILL_TOKENS_SQL = "WITH " + CLEANED_RECORDS_CTE + "," + _TOKENS + """
SELECT token, count(*) AS mentions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank
FROM tokens
WHERE token <> '' AND lower(token) NOT IN (SELECT lower(skill) FROM skill_vocabulary)
GROUP BY token"""
