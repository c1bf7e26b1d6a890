"""Linear pay models fitted by least squares.

One scan of the rows sums the products of all pairs of features. What is left to solve
is as small as the number of features, and is solved so that features that depend on
others (every title, city and degree besides an intercept) do no harm.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.sources.tables import CategoryRules, PayModel

# Directions with a smaller share of the largest eigenvalue than this count as dependent.
DEPENDENT = 1e-11

FIELDS = {"title": "Job_Title", "location": "Location", "education": "Education_Level"}


def solve_products(products: np.ndarray) -> np.ndarray:
    """Weights of the first columns that give the last one, from the sums of all products.

    Of several solutions, the shortest in units of each feature's size is returned.
    """
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1
    scaled = products / size / size[:, None]
    values, directions = np.linalg.eigh(scaled[:-1, :-1])
    keep = values > DEPENDENT * max(values.max(), 0)
    known = directions[:, keep]
    return known @ ((known.T @ scaled[:-1, -1]) / values[keep]) * size[-1] / size[:-1]


def fit_pay_model(rows: DataFrame, rules: CategoryRules, vocabulary: list[str], **about) -> PayModel:
    """Fit Salary_INR of cleaned rows with ``skill_flags`` in the form of the published pay models.

    ``about`` gives the model's other fields. Without rows all weights are 0.
    """
    years = F.col("Experience_Years")
    terms = [(kind, value) for kind in FIELDS for value in rules.canonical_values(kind)]
    features = [F.lit(1.0), years, years * years, *[F.col(FIELDS[kind]) == value for kind, value in terms],
                *[F.col("skill_flags")[i] for i in range(len(vocabulary))], F.col("Salary_INR")]
    vectors = rows.select(array_to_vector(F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in features])).alias("v"))
    weights = np.zeros(len(features) - 1)
    if not rows.isEmpty():
        weights = solve_products(RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v")).computeGramianMatrix().toArray())
    by_kind: dict[str, dict[str, float]] = {}
    for (kind, term), weight in zip([*terms, *[("skill", s) for s in vocabulary]], weights[3:].tolist()):
        by_kind.setdefault(kind, {})[term] = weight
    return PayModel(intercept=float(weights[0]), per_year=float(weights[1]), per_year_sq=float(weights[2]), weights=by_kind, **about)
