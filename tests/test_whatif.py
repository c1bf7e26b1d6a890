"""What-if scoring with a fixed linear model, so every answer is exact."""

from pyspark.sql import functions as F

from payscope.operators import scoring
from payscope.plans.serving import score_batch_rows
from payscope.sources.tables import PayModel

VOCAB = ("Python", "Java", "C++", "JavaScript", "Go", "SQL", "Spark", "AWS", "Docker", "Kubernetes",
         "PyTorch", "TensorFlow", "React", "System Design", "Agile")
MODEL = PayModel(
    model_id=1, model_name="fixed", intercept=200_000.0, per_year=100_000.0, per_year_sq=0.0, mae=150_000.0,
    r2=0.5, trained_at=None, is_deployed=True,
    weights={"skill": {"Python": 50_000.0, "Java": -5_000.0, "SQL": 20_000.0, "Spark": 80_000.0, "AWS": 80_000.0,
                       "Docker": 30_000.0, "Kubernetes": 60_000.0, "Agile": 1_000.0}})
ALL_BUT_AGILE = [s for s in VOCAB if s != "Agile"]


def _scored(spark, profiles):
    df = spark.createDataFrame(
        [(i, "Data Scientist", "Bangalore", "Bachelor's", y, s) for i, (y, s) in enumerate(profiles)],
        "request_id long, Job_Title string, Location string, Education_Level string, Experience_Years double, "
        "skill_list array<string>")
    scorer = scoring.LinearPayScorer(MODEL, VOCAB)
    flagged = scoring.with_flag_columns(df, scoring.exact_flags(F.col("skill_list"), list(VOCAB)))
    return scoring.uplift_candidates(scoring.score_profiles(flagged, scorer), scorer)


def test_scores_ranges_and_recommendations(spark):
    profiles = [(3.0, ["Python", "SQL"]), (0.0, []), (0.5, None), (3.0, ALL_BUT_AGILE), (3.0, list(VOCAB))]
    rows = {r["request_id"]: r for r in score_batch_rows(_scored(spark, profiles), MODEL.mae).collect()}
    expect = [(570_000, [("Spark", 80_000), ("AWS", 80_000), ("Kubernetes", 60_000)]),
              (300_000, []),
              (300_000, [("Spark", 30_000), ("AWS", 30_000), ("Kubernetes", 10_000)]),
              (815_000, []),
              (816_000, [])]
    for i, (score, recs) in enumerate(expect):
        r = rows[i]
        assert r["salary_inr"] == score
        assert (r["range_low_inr"], r["range_high_inr"]) == (score - 150_000, score + 150_000)
        assert [(x["skill"], x["gain_inr"]) for x in r["recommendations"]] == recs


def test_uplift_rows_drop_gains_of_exactly_one_thousand(spark):
    scorer = scoring.LinearPayScorer(MODEL, VOCAB)
    rows = scoring.uplift_rows(_scored(spark, [(3.0, ALL_BUT_AGILE), (3.0, ["Python", "SQL"])]), scorer).collect()
    assert {(r["request_id"], r["skill"]) for r in rows if r["request_id"] == 0} == set()
    assert {r["skill"] for r in rows if r["request_id"] == 1} == {"Docker", "Kubernetes", "Spark", "AWS"}


def test_null_raw_score_is_not_floored(spark):
    df = spark.createDataFrame([(None,), (100.0,), (500_000.0,)], "raw double")
    got = [r[0] for r in df.select(scoring.floored(F.col("raw"))).collect()]
    assert got == [None, 300_000.0, 500_000.0]
