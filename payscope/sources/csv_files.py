"""Reading survey CSV files directly into a typed table.

Spark's CSV reader parses quoting (doubled quotes included) in parallel; every
field is read as text, the missing-value tokens become NULL and the numeric
columns are parsed with ``try_cast``. Spark takes the column order from the
header of the first file, so this reader suits files that share one header.
A number that does not parse becomes NULL here; uploads whose headers differ
in order, or whose malformed lines must be quarantined, go through
``csv_lines.parse_upload_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import presets
from payscope.sources.csv_lines import NUMERIC_COLUMNS


def read_survey_csv(spark: SparkSession, path: str, columns: list[str] = presets.UPLOAD_COLUMNS,
                    missing_tokens: list[str] = presets.CSV_MISSING_TOKENS) -> DataFrame:
    """Typed rows of headered CSV files at ``path`` (a file, folder or glob)."""
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("inferSchema", False).option("nullValue", "\u0000").option("emptyValue", "")
           .option("mode", "PERMISSIVE").option("enforceSchema", False).csv(path))
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header at {path} lacks columns {missing}")

    def typed(c: str):
        v = F.when(F.col(c).isin(missing_tokens), F.lit(None).cast("string")).otherwise(F.col(c))
        return v.try_cast("double").alias(c) if c in NUMERIC_COLUMNS else v.alias(c)

    return raw.select(*[typed(c) for c in columns])
