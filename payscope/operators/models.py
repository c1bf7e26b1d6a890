"""Model features and regressors as MLlib pipeline stages.

Preprocessing is fitted inside the pipeline so that cross-validation refits it
per fold: experience is standardised with the training mean and population
standard deviation (``PopulationStandardScaler``), the three categories are
one-hot encoded over the sorted training categories (an unseen value encodes
as all zeros), and the fifteen skill flags pass through unchanged. Regressors
are MLlib's linear regression (elastic net), and the random forest and boosted trees
of ``operators.trees``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope import presets
from payscope.operators import scoring
from payscope.operators.cleaning import CleaningModel
from payscope.operators.trees import BoostedTrees, RandomForest

CATEGORY_COLUMNS = ["Job_Title", "Location", "Education_Level"]
LABEL = "Salary_INR"
FEATURES = "features"


class _ScalerParams(HasInputCol, HasOutputCol):
    mean = Param(Params._dummy(), "mean", "training mean", typeConverter=TypeConverters.toFloat)
    std = Param(Params._dummy(), "std", "training population standard deviation (1 if 0)",
                typeConverter=TypeConverters.toFloat)


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / std with the learned mean and population standard deviation."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=0.0, std=1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m, s = self.getOrDefault(self.mean), self.getOrDefault(self.std)
        x = F.col(self.getInputCol()).cast("double")
        return dataset.withColumn(self.getOutputCol(), (x - F.lit(m)) / F.lit(s))


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean and population standard deviation of one numeric column.

    MLlib's StandardScaler uses the sample standard deviation and works on
    vectors; this stage matches the population definition and keeps a plain
    double column. A constant column gets scale 1.
    """

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationStandardScalerModel:
        c = self.getInputCol()
        r = dataset.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        std = r["s"] if r["s"] else 1.0
        return PopulationStandardScalerModel(inputCol=c, outputCol=self.getOutputCol(),
                                             mean=float(r["m"] or 0.0), std=float(std))


class SurveyCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns raw submissions into model input: fixed fill values, canonical categories, skill flags.

    As first stage of a fitted pipeline it carries what cleaning learned from the
    training rows, so that one ``transform`` scores raw rows. Rows without a salary
    stay. Adds ``skill_flags`` and one column per flag.
    """

    cleaning = Param(Params._dummy(), "cleaning", "a CleaningModel as JSON", typeConverter=TypeConverters.toString)
    skills = Param(Params._dummy(), "skills", "the skill vocabulary in order", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, cleaning=None, skills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocab = self.getOrDefault(self.skills)
        clean = CleaningModel.from_json(self.getOrDefault(self.cleaning)).fill_and_canonicalize(dataset)
        flags = F.array(*scoring.substring_flags(F.col("Skills"), vocab))
        return with_flag_columns(clean.withColumn("skill_flags", flags), len(vocab))


def flag_columns(n_skills: int) -> list[str]:
    return [f"skill_flag_{i}" for i in range(n_skills)]


def with_flag_columns(df: DataFrame, n_skills: int, array_col: str = "skill_flags") -> DataFrame:
    return df.withColumns({c: F.col(array_col)[i].cast("double") for i, c in enumerate(flag_columns(n_skills))})


def preprocessing_stages(n_skills: int) -> list:
    """Scaler, one-hot encoders and assembler, in feature order."""
    stages = [PopulationStandardScaler(inputCol="Experience_Years", outputCol="experience_scaled")]
    for c in CATEGORY_COLUMNS:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
                                outputCols=[f"{c}_onehot" for c in CATEGORY_COLUMNS], dropLast=True))
    stages.append(VectorAssembler(
        inputCols=["experience_scaled", *[f"{c}_onehot" for c in CATEGORY_COLUMNS], *flag_columns(n_skills)],
        outputCol=FEATURES))
    return stages


def elastic_net(train_label_std: float, alpha: float = presets.ELASTIC_NET["alpha"],
                l1_ratio: float = presets.ELASTIC_NET["l1_ratio"]) -> LinearRegression:
    """Linear regression minimising (1/2m)·RSS + alpha·l1_ratio·|w|₁ + alpha·(1 − l1_ratio)/2·|w|².

    MLlib standardises the label internally, which scales its L2 term by the
    label's standard deviation, so the penalties are converted: regParam =
    alpha·l1_ratio + alpha·(1 − l1_ratio)·σ and elasticNetParam = alpha·l1_ratio / regParam.
    """
    reg = alpha * l1_ratio + alpha * (1 - l1_ratio) * train_label_std
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=reg,
                            elasticNetParam=(alpha * l1_ratio / reg) if reg > 0 else 0.0,
                            standardization=False, maxIter=10_000, tol=1e-12, solver="l-bfgs")


def random_forest(num_trees: int = presets.RANDOM_FOREST["num_trees"],
                  max_depth: int = presets.RANDOM_FOREST["max_depth"]) -> RandomForest:
    return RandomForest(num_trees, max_depth, presets.SEED, labelCol=LABEL, featuresCol=FEATURES)


def boosted_trees(rounds: int, depth: int, rate: float) -> BoostedTrees:
    """Boosted trees that add ``rate`` times a fit of the residuals each round."""
    return BoostedTrees(rounds, depth, rate, labelCol=LABEL, featuresCol=FEATURES)


def pipeline(regressor, n_skills: int) -> Pipeline:
    return Pipeline(stages=[*preprocessing_stages(n_skills), regressor])


def metrics(predictions: DataFrame, keys: list[str] | None = None, label: str = LABEL,
            prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R² (1 − SSres/SStot; 1 or 0 for a constant label), optionally grouped."""
    keys = keys or []
    r = F.col(label) - F.col(prediction)
    agg = predictions.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg(F.abs(r)).alias("mae"), F.avg(r * r).alias("_mse"),
        F.sum(r * r).alias("_ssr"), (F.var_pop(label) * F.count("*")).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst"))
          .when(F.col("_ssr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*keys, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))
