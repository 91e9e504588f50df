"""Which saved model serves: a log of model paths whose last entry counts.

Replacing a model adds an entry and touches neither model, so the earlier one
stays loadable.  One job at a time may replace the model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number bigint, model string, since timestamp"


def served_models(spark: SparkSession, log: str) -> DataFrame:
    """All models that have served, with the time since when; empty before the first."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def serving_model(spark: SparkSession, log: str) -> str | None:
    """Path of the model that serves now."""
    last = served_models(spark, log).agg(F.max(F.struct("number", "model")).alias("last")).first().last
    return last.model if last else None


def serve_model(spark: SparkSession, log: str, model: str) -> None:
    """Let the model saved at ``model`` serve from now on."""
    number = served_models(spark, log).count() + 1
    entry = spark.range(0, 1, 1, 1).select(F.lit(number).cast("bigint").alias("number"), F.lit(model).alias("model"), F.current_timestamp().alias("since"))
    entry.write.mode("append").parquet(log)
