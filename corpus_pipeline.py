"""From raw documents to token files: a training corpus in five stages.

Each stage takes ``(spark, docs, folder)``, works on what the one before kept,
and returns a table that is written before the next one reads it.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jobs, token_files
from shelfwise.llm.decontaminate import contaminated
from shelfwise.llm.near_dedup import one_of_each, text_id
from shelfwise.llm.source_mix import mix_sources
from shelfwise.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject."""
    return docs.where(jobs.toxic_lexicon(spark, folder).score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item."""
    # Rows are told by their text, as ids may be missing or repeated.
    found = contaminated(docs.select(text_id().alias("_id"), "text"), jobs.table(spark, folder, "benchmark"), key="_id")
    found = found.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(found, text_id() == F.col("_leaked"), "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of the documents, drawn so that sources have their weights."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, carry=docs.columns).passages().select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each passage's token ids lie in the files."""
    return token_files.write_tokens(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
