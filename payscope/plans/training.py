"""Training, evaluating and tuning salary regressors.

Rows are the cleaned records with fifteen substring skill flags; the label is
Salary_INR. The 80/20 split, the tuning sample and the cross-validation folds
are exact-size and seeded by key hash (``operators.sampling``). Each model is
a pipeline of preprocessing and regressor, so cross-validation refits the
preprocessing inside every fold. The split rows are checkpointed once to the
shared checkpoint folder because every fit iterates over them.
"""

from __future__ import annotations

import itertools
import json
import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope import presets
from payscope.operators import models
from payscope.operators.sampling import assign_rows
from payscope.operators.trees import BoostedTrees, boost_together
from payscope.plans.skills import flagged_records
from payscope.sources.storage import checkpoint_root, scratch_path, table_state
from payscope.sources.tables import load_vocabulary, table_path

KEY = ["profile_id", "submitted_at"]
SPLIT_SALT, SAMPLE_SALT, FOLD_SALT = "train-test-split", "tuning-sample", "cv-folds"

# Training rows per partition of model input. Tree learners run several jobs
# per boosting round, so small inputs are kept in few partitions and large
# ones spread over as many as their size needs.
ROWS_PER_TRAINING_PARTITION = 250_000

# Up to so many partitions, Spark writes a shuffle without holding the rows of the writing task in memory.
MOST_TRAINING_PARTITIONS = 200

_memo: dict = {}


def data_state(spark: SparkSession, data_dir: str) -> str:
    """Which tables a model learns from: their folder and what it now holds."""
    tables = ("salary_records", "category_rules", "skill_vocabulary")
    return " ".join([data_dir, *(table_state(spark, table_path(data_dir, t)) for t in tables)])


def fresh(spark: SparkSession, data_dir: str, key: tuple, build):
    """Keep expensive results (split rows, tuned models) until the application ends or the tables change."""
    application, state = spark.sparkContext.applicationId, data_state(spark, data_dir)
    stale = [k for k in _memo if k[0] != application or (k[1] == data_dir and k[2] != state)]
    for k in stale:
        del _memo[k]
    k = (application, data_dir, state, *key)
    if k not in _memo:
        _memo[k] = build()
    return _memo[k]


def _spread(rows: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` rows evenly into as many partitions as they need, by their position, so that no task sorts them."""
    parts = min(max(1, math.ceil(n / ROWS_PER_TRAINING_PARTITION)), MOST_TRAINING_PARTITIONS)
    return rows.withColumn("_at", F.monotonically_increasing_id()).repartition(parts, "_at").drop("_at")


def split_rows(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Cleaned, flagged rows with ``split`` ('train' or 'test'); exactly ceil(0.2 n) test rows."""

    def build() -> DataFrame:
        checkpoint_root(spark)
        flagged, _ = flagged_records(spark, data_dir)
        n = flagged.count()
        n_test = math.ceil(presets.TEST_FRACTION * n)
        rows = assign_rows(flagged, KEY, [n_test, n - n_test], seed, SPLIT_SALT)
        rows = rows.withColumn("split", F.when(F.col("_segment") == 0, "test").otherwise("train"))
        return _spread(rows.drop("_segment"), n).checkpoint(eager=True)

    return fresh(spark, data_dir, ("split", seed), build)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == "test")


def _model_input(df: DataFrame, n_skills: int) -> DataFrame:
    return models.with_flag_columns(df, n_skills)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row assigned to train or test by a seeded, exact-size, repeatable 80/20 split."""
    return split_rows(spark, data_dir).select(*KEY, "split")


def standard_scale_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience standardised with the train rows' mean and population standard deviation."""
    rows = split_rows(spark, data_dir)
    scaler = models.PopulationStandardScaler(inputCol="Experience_Years", outputCol="experience_scaled")
    fitted = scaler.fit(rows.where(F.col("split") == "train"))
    return fitted.transform(rows).select(
        "profile_id", "split", "experience_scaled",
        F.lit(fitted.getOrDefault(fitted.mean)).alias("fit_mean"), F.lit(fitted.getOrDefault(fitted.std)).alias("fit_std"))


def tuning_sample_rows(spark: SparkSession, data_dir: str, size: int | None = None,
                       seed: int = presets.SEED) -> DataFrame:
    """An exact-size seeded sample of train rows without replacement (default: all of them)."""
    train = _train(spark, data_dir)
    n = train.count()
    k = n if size is None else size
    if k > n:
        raise ValueError(f"a tuning sample of {k} rows was asked for but there are only {n} train rows")
    return assign_rows(train, KEY, [k, n - k], seed, SAMPLE_SALT).where(F.col("_segment") == 0).drop("_segment")


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the tuning sample (all train rows by default)."""
    return tuning_sample_rows(spark, data_dir).select(*KEY)


def fold_rows(spark: SparkSession, data_dir: str, rows: DataFrame | None = None,
              folds: int = presets.NUM_FOLDS, seed: int = presets.SEED) -> DataFrame:
    """Rows (train rows by default) with ``fold`` 0..folds-1; fold sizes differ by at most one."""
    rows = _train(spark, data_dir) if rows is None else rows
    n = rows.count()
    q, r = divmod(n, folds)
    sizes = [q + 1 if i < r else q for i in range(folds)]
    seg = assign_rows(rows, KEY, sizes, seed, FOLD_SALT)
    return seg.withColumn("fold", F.col("_segment").cast("int")).drop("_segment")


def _fold_input(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Model input with ``fold``, stored in as many partitions as its size needs."""
    rows = _train(spark, data_dir) if rows is None else rows
    data = _model_input(fold_rows(spark, data_dir, rows=rows), len(load_vocabulary(spark, data_dir)))
    return _spread(data, rows.count()).checkpoint(eager=True)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows assigned to three seeded folds."""
    return fold_rows(spark, data_dir).select(*KEY, "fold")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot dictionary fitted on train rows: slot per category in ascending order."""
    train = _train(spark, data_dir)
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("category")) for c in models.CATEGORY_COLUMNS
    ])).alias("e")).select("e.*").distinct()
    w = Window.partitionBy("field").orderBy("category")
    return long.select("field", "category", (F.row_number().over(w) - 1).cast("int").alias("slot"))


def _fit_preprocessing(spark: SparkSession, data_dir: str):
    n_skills = len(load_vocabulary(spark, data_dir))
    return Pipeline(stages=models.preprocessing_stages(n_skills)).fit(_model_input(_train(spark, data_dir), n_skills))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's feature vector: scaled experience, one-hot blocks, skill flags."""
    n_skills = len(load_vocabulary(spark, data_dir))
    prep = _fit_preprocessing(spark, data_dir)
    out = prep.transform(_model_input(split_rows(spark, data_dir), n_skills))
    return out.select("profile_id", "split", vector_to_array(models.FEATURES).alias("features"), "Salary_INR")


def feature_names(fitted: PipelineModel, vocab: list[str]) -> list[str]:
    """Names of the assembled features, in vector order."""
    names = ["Experience_Years"]
    for stage in fitted.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            col = stage.getInputCol()
            names += [f"{col}={label}" for label in stage.labels]
    return names + [f"skill={s}" for s in vocab]


def _fit(spark: SparkSession, data_dir: str, regressor) -> PipelineModel:
    n_skills = len(load_vocabulary(spark, data_dir))
    return models.pipeline(regressor, n_skills).fit(_model_input(_train(spark, data_dir), n_skills))


def _fit_each(spark: SparkSession, data_dir: str, regressors: dict) -> dict[str, PipelineModel]:
    """Several regressors fitted on the train rows, the boosted ones together."""
    prep = _fit_preprocessing(spark, data_dir)
    train = prep.transform(_model_input(_train(spark, data_dir), len(load_vocabulary(spark, data_dir))))
    boosted = {name: r for name, r in regressors.items() if isinstance(r, BoostedTrees)}
    fitted = dict(zip(boosted, boost_together([(train, list(boosted.values()))])[0])) if boosted else {}
    return {name: PipelineModel([*prep.stages, fitted[name] if name in fitted else r.fit(train)])
            for name, r in regressors.items()}


def test_predictions(spark: SparkSession, data_dir: str, fitted: PipelineModel) -> DataFrame:
    n_skills = len(load_vocabulary(spark, data_dir))
    return fitted.transform(_model_input(test_rows(spark, data_dir), n_skills))


def _elastic_net_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    sigma = _train(spark, data_dir).agg(F.stddev_samp(models.LABEL)).first()[0] or 0.0
    return _fit(spark, data_dir, models.elastic_net(sigma))


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients (alpha 0.4, L1 share 0.7) per named feature, plus the intercept."""
    vocab = load_vocabulary(spark, data_dir)
    fitted = _elastic_net_model(spark, data_dir)
    lr = fitted.stages[-1]
    names = feature_names(fitted, vocab)
    rows = [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _predictions_of(spark: SparkSession, data_dir: str, regressor) -> DataFrame:
    fitted = _fit(spark, data_dir, regressor)
    return test_predictions(spark, data_dir, fitted).select(*KEY, "Salary_INR", "prediction")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of a 50-tree, depth-12 regression forest fitted on train rows."""
    return _predictions_of(spark, data_dir, models.random_forest())


def boosted_fast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of 100 rounds of depth-5 boosted trees at rate 0.1."""
    p = presets.BOOSTED_FAST
    return _predictions_of(spark, data_dir, models.boosted_trees(p["rounds"], p["depth"], p["rate"]))


def boosted_slow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of 100 rounds of depth-6 boosted trees at rate 0.05."""
    p = presets.BOOSTED_SLOW
    return _predictions_of(spark, data_dir, models.boosted_trees(p["rounds"], p["depth"], p["rate"]))


def _named_regressors(spark: SparkSession, data_dir: str) -> dict:
    sigma = _train(spark, data_dir).agg(F.stddev_samp(models.LABEL)).first()[0] or 0.0
    f, s = presets.BOOSTED_FAST, presets.BOOSTED_SLOW
    return {
        "elastic_net": models.elastic_net(sigma),
        "random_forest": models.random_forest(),
        "boosted_fast": models.boosted_trees(f["rounds"], f["depth"], f["rate"]),
        "boosted_slow": models.boosted_trees(s["rounds"], s["depth"], s["rate"]),
    }


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of four regressors, from the stored metrics table."""
    return spark.read.parquet(run_compare_regressors(spark, data_dir, scratch_path(spark, "regressor-metrics")))


def regressor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE, RMSE and R² of four regressors fitted on one seeded 80/20 split."""
    n_train = _train(spark, data_dir).count()
    n_test = test_rows(spark, data_dir).count()
    tables = []
    for name, fitted in _fit_each(spark, data_dir, _named_regressors(spark, data_dir)).items():
        m = models.metrics(test_predictions(spark, data_dir, fitted)).first()
        tables.append((name, m["mae"], m["rmse"], m["r2"], n_train, n_test))
    return spark.createDataFrame(
        tables, "model string, mae double, rmse double, r2 double, train_rows bigint, test_rows bigint")


def _prepared_folds(folds: DataFrame, n_skills: int) -> list[tuple[DataFrame, DataFrame]]:
    """For each fold the rows outside and inside it, with features as the rows outside teach them."""
    prepared = []
    for f in range(presets.NUM_FOLDS):
        train, held = folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)
        prep = Pipeline(stages=models.preprocessing_stages(n_skills)).fit(train)
        prepared.append((prep.transform(train), prep.transform(held)))
    return prepared


def cross_validate_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean R² of the fast boosted preset, preprocessing refitted in each fold.

    The three fold fits are independent and grow together.
    """
    folds = _fold_input(spark, data_dir)
    p = presets.BOOSTED_FAST
    prepared = _prepared_folds(folds, len(load_vocabulary(spark, data_dir)))
    fits = boost_together([(train, [models.boosted_trees(p["rounds"], p["depth"], p["rate"])]) for train, _ in prepared])
    rows = []
    for f, ((fitted,), (_, held)) in enumerate(zip(fits, prepared)):
        m = models.metrics(fitted.transform(held)).first()
        rows.append((f, m["n"], m["r2"]))
    rows.append((-1, sum(r[1] for r in rows), sum(r[2] for r in rows) / len(rows)))
    return spark.createDataFrame(rows, "fold int, n bigint, r2 double")


def draw_settings(space: dict, draws: int, seed: int = presets.SEED) -> list[dict]:
    """``draws`` distinct settings of a grid, drawn without replacement with ``seed``."""
    grid = [dict(zip(space, values)) for values in itertools.product(*space.values())]
    return random.Random(seed).sample(grid, draws)


def _r2_from_mse(mse: float, n: int, sst: float) -> float:
    if sst > 0:
        return 1.0 - mse * n / sst
    return 1.0 if mse == 0 else 0.0


def random_search(spark: SparkSession, data_dir: str, space: dict, draws: int,
                  rows: DataFrame | None = None) -> tuple[list[dict], list[float], PipelineModel]:
    """Score drawn settings by 3-fold mean R² (preprocessing refitted per fold), refit the best.

    Boosting is sequential and deterministic here (no subsampling), so a model
    with R rounds contains every shorter model as its first trees. Settings
    that differ only in rounds therefore share one fit per fold at the largest
    drawn round count, and ``evaluateEachIteration`` on the held-out fold gives
    the squared error, hence R², after every round. All fits grow together.
    """
    n_skills = len(load_vocabulary(spark, data_dir))
    tuning = tuning_sample_rows(spark, data_dir) if rows is None else rows
    data = _fold_input(spark, data_dir, tuning)
    settings = draw_settings(space, draws)
    longest: dict[tuple, int] = {}
    for st in settings:
        key = (st["depth"], st["rate"])
        longest[key] = max(longest.get(key, 0), st["rounds"])

    prepared, curves = _prepared_folds(data, n_skills), {}
    fits = boost_together([(train, [models.boosted_trees(rounds, *key) for key, rounds in longest.items()])
                           for train, _ in prepared])
    for fold, (_, held) in enumerate(prepared):
        stats = held.agg(F.count("*").alias("n"), (F.var_pop(models.LABEL) * F.count("*")).alias("sst")).first()
        for key, fitted in zip(longest, fits[fold]):
            mse = fitted.evaluateEachIteration(held)
            curves[key, fold] = [_r2_from_mse(m, stats["n"], stats["sst"] or 0.0) for m in mse]
    scores = [sum(curves[((st["depth"], st["rate"]), f)][st["rounds"] - 1] for f in range(presets.NUM_FOLDS))
              / presets.NUM_FOLDS for st in settings]
    best = settings[max(range(len(scores)), key=lambda i: (scores[i], -i))]
    refit = models.pipeline(models.boosted_trees(best["rounds"], best["depth"], best["rate"]), n_skills).fit(data)
    return settings, scores, refit


def _search_table(spark: SparkSession, settings: list[dict], scores: list[float]) -> DataFrame:
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [(i + 1, s["rounds"], s["depth"], float(s["rate"]), float(sc), i == best)
            for i, (s, sc) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(
        rows, "draw_order int, rounds int, depth int, rate double, mean_cv_r2 double, is_best boolean")


SEARCH_SPACES = {
    "fast": (presets.FAST_SPACE, presets.FAST_SPACE_DRAWS),
    "slow": (presets.SLOW_SPACE, presets.SLOW_SPACE_DRAWS),
}


def search(spark: SparkSession, data_dir: str, which: str, spaces: dict | None = None):
    """Settings, scores and refitted best model of a named search space, computed once."""
    space, draws = (spaces or SEARCH_SPACES)[which]
    key = ("search", which, json.dumps(space, sort_keys=True), draws)
    return fresh(spark, data_dir, key, lambda: random_search(spark, data_dir, space, draws))


def random_search_fast_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight of 27 fast-space settings by 3-fold mean R²; the best is refitted on all tuning rows."""
    settings, scores, _ = search(spark, data_dir, "fast")
    return _search_table(spark, settings, scores)


def random_search_slow_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten of 27 slow-space settings by 3-fold mean R²; the best is refitted on all tuning rows."""
    settings, scores, _ = search(spark, data_dir, "slow")
    return _search_table(spark, settings, scores)


def boosting_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE after each of the slow preset's 100 boosting rounds."""
    n_skills = len(load_vocabulary(spark, data_dir))
    p = presets.BOOSTED_SLOW
    fitted = _fit(spark, data_dir, models.boosted_trees(p["rounds"], p["depth"], p["rate"]))
    prepared = PipelineModel(stages=fitted.stages[:-1]).transform(_model_input(_train(spark, data_dir), n_skills))
    losses = fitted.stages[-1].evaluateEachIteration(prepared, "squared")
    return spark.createDataFrame([(i, math.sqrt(v)) for i, v in enumerate(losses)], "iter int, rmse double")


def run_compare_regressors(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the regressor comparison (test MAE, RMSE and R² per model) as a table."""
    regressor_metrics(spark, data_dir).write.parquet(f"{out_dir}/regressor_metrics")
    return f"{out_dir}/regressor_metrics"
