"""Model laws: elastic-net optimality, exact save/load round trip, falling training error."""

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from payscope.operators import models
from payscope.plans import training


def test_elastic_net_meets_its_optimality_conditions(spark, small_dir):
    fitted = training._elastic_net_model(spark, small_dir)
    prepared = PipelineModel(stages=fitted.stages[:-1]).transform(
        training._model_input(training._train(spark, small_dir), 15))
    rows = prepared.select("features", "Salary_INR").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    lr = fitted.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    resid = y - b - x @ w
    m = len(y)
    objective = (resid @ resid) / (2 * m) + 0.28 * np.abs(w).sum() + 0.06 * (w @ w)
    grad = -(x.T @ resid) / m + 0.12 * w
    tol = 1e-6 * objective
    assert abs(resid.sum() / m) <= tol
    for j in range(len(w)):
        if w[j] != 0:
            assert abs(grad[j] + 0.28 * np.sign(w[j])) <= tol, j
        else:
            assert abs(grad[j]) <= 0.28 + tol, j


def test_pipeline_round_trip_predicts_the_same(spark, small_dir):
    fitted = training._fit(spark, small_dir, models.boosted_trees(5, 3, 0.1))
    path = tempfile.mkdtemp(prefix="run-model-") + "/model"
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = training._model_input(training.test_rows(spark, small_dir), 15)
    a = fitted.transform(test).select("profile_id", "submitted_at", F.col("prediction").alias("a"))
    b = loaded.transform(test).select("profile_id", "submitted_at", F.col("prediction").alias("b"))
    joined = a.join(b, ["profile_id", "submitted_at"])
    assert joined.where(F.col("a") != F.col("b")).count() == 0


def test_training_error_falls_with_rounds(spark, small_dir):
    fitted = training._fit(spark, small_dir, models.boosted_trees(15, 4, 0.1))
    prepared = PipelineModel(stages=fitted.stages[:-1]).transform(
        training._model_input(training._train(spark, small_dir), 15))
    losses = fitted.stages[-1].evaluateEachIteration(prepared, "squared")
    assert all(b <= a + 1e-6 for a, b in zip(losses, losses[1:]))
    assert losses[-1] < losses[0]


def test_draws_are_distinct_and_seeded():
    space = {"rounds": [1, 2, 3], "depth": [4, 5, 6], "rate": [0.1, 0.2, 0.3]}
    a = training.draw_settings(space, 8)
    assert len({tuple(s.values()) for s in a}) == 8
    assert a == training.draw_settings(space, 8)
    with pytest.raises(ValueError):
        training.draw_settings(space, 28)


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    # Made-up labels and predictions, including a repeated pair.
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.5), (7.0, 8.0), (9.0, 11.0), (9.0, 11.0), (1.0, 0.5)],
                               "Salary_INR double, prediction double")
    ours = models.metrics(df).first()
    for name in ("mae", "rmse", "r2"):
        theirs = RegressionEvaluator(labelCol="Salary_INR", predictionCol="prediction", metricName=name).evaluate(df)
        assert ours[name] == pytest.approx(theirs, rel=1e-12)


def test_shorter_boosting_runs_are_prefixes_of_longer_ones(spark, small_dir):
    folds = training._model_input(training.fold_rows(spark, small_dir), 15).checkpoint(eager=True)
    train, held = folds.where(F.col("fold") != 0), folds.where(F.col("fold") == 0)
    prep = PipelineModel(stages=models.pipeline(models.boosted_trees(1, 2, 0.1), 15).fit(train).stages[:-1])
    prepared_train, prepared_held = prep.transform(train), prep.transform(held)
    long_model = models.boosted_trees(6, 3, 0.1).fit(prepared_train)
    short_model = models.boosted_trees(3, 3, 0.1).fit(prepared_train)
    per_round = long_model.evaluateEachIteration(prepared_held, "squared")
    short = short_model.transform(prepared_held)
    mse = short.agg(F.avg((F.col("Salary_INR") - F.col("prediction")) ** 2)).first()[0]
    assert per_round[2] == pytest.approx(mse, rel=1e-9)


def test_search_returns_every_draw_and_a_refitted_best(spark, small_dir):
    space = {"rounds": [2, 4], "depth": [2], "rate": [0.1]}
    settings, scores, best = training.random_search(spark, small_dir, space, 2)
    assert len(settings) == len(scores) == 2
    assert best.stages[-1].getNumTrees == settings[max(range(2), key=lambda i: (scores[i], -i))]["rounds"]
