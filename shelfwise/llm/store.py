"""Intermediate tables in the shared folder, so that later steps neither repeat
earlier work nor depend on the executor that did it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.workspace import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path that no other run uses, below the cluster's shared folder."""
    return f"{shared_dir(spark)}/shelfwise/llm/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and return the written table."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table given by the caller's own values, built in the JVM."""
    from pyspark.sql import functions as F

    names_types = [x.strip().split(" ", 1) for x in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, names_types)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
