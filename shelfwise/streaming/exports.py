"""Continuous processing of catalog export files.

Export files land in a folder (or several folders matched by a glob) as
Parquet line tables ``file_name, line_no, exported_at, value``.  A file
source with a fixed schema picks up new files in any order; each
micro-batch parses its lines with the same expressions as the batch jobs,
and a file sink with a checkpoint appends the results.  Spark's file sink
commits every batch exactly once, so a restart after a stop (or a lost
executor) neither loses nor repeats rows, and reading the output folder
gives the same rows as the batch job over all files, whatever the arrival
order or batch sizes.

Refused lines go to their own quarantine folder with file and line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.bayes import TextCategoryModel
from shelfwise.operators.catalog import is_categorized, label_leaf, leaf_corpus, product_text
from shelfwise.sources.catalog import catalog_rejects, parse_catalog

EXPORT_LINE_SCHEMA = "file_name string, line_no bigint, exported_at timestamp, value string"


def read_export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of export lines with a fixed schema; nothing is inferred."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


@dataclass
class StreamTargets:
    """Output and checkpoint folders of one streaming job."""

    output: str
    quarantine: str
    checkpoint: str


def _append(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_quarantine(lines: DataFrame, targets: StreamTargets, available_now: bool = True) -> StreamingQuery:
    rejects = catalog_rejects(lines).select("file_name", "line_no", "value")
    return _append(rejects, targets.quarantine, f"{targets.checkpoint}/quarantine", available_now)


def start_leaf_corpus_stream(spark: SparkSession, source: str, taxonomy: DataFrame, targets: StreamTargets,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append the leaf-labelled corpus of newly arrived export files."""
    lines = read_export_stream(spark, source, max_files_per_trigger)
    corpus = leaf_corpus(parse_catalog(lines), taxonomy).select("file_name", "line_no", "id", "text", "label")
    return [
        _append(corpus, targets.output, f"{targets.checkpoint}/corpus", available_now),
        start_quarantine(lines, targets, available_now),
    ]


def start_categorize_stream(spark: SparkSession, source: str, taxonomy: DataFrame, model: TextCategoryModel,
                            targets: StreamTargets, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append a prediction for every accepted line of newly arrived export files.

    Each row carries the line's own leaf code and whether it is categorised,
    so disagreements and fill candidates can be read straight off the output.
    """
    lines = read_export_stream(spark, source, max_files_per_trigger)
    scored = categorize_lines(lines, taxonomy, model).drop("probability")
    return [
        _append(scored, targets.output, f"{targets.checkpoint}/predictions", available_now),
        start_quarantine(lines, targets, available_now),
    ]


def categorize_lines(lines: DataFrame, taxonomy: DataFrame, model: TextCategoryModel) -> DataFrame:
    """Predict every accepted export line whose product text has tokens.

    Works the same on a batch and on a stream of lines: each row keeps its
    own leaf code and whether it is categorised next to the prediction.
    """
    accepted = label_leaf(parse_catalog(lines), taxonomy).withColumn("text", product_text())
    return model.transform(accepted, "text").select(
        "file_name", "line_no", "id", "label", "predicted_label", "probability",
        is_categorized("cat3").alias("categorized"),
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
