"""Where jobs write their outputs.

Jobs write models, corpora, exports and quarantine tables under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the directory set
with ``SparkContext.setCheckpointDir``), so every executor sees them and
they survive executor loss.  A job never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

ROOT = "shelfwise"


def shared_dir(spark: SparkSession) -> str:
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return base.rstrip("/")


def input_tag(folder: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return "in-" + hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A stable folder, per input folder, for outputs that each run replaces."""
    return "/".join([shared_dir(spark), ROOT, input_tag(folder), *parts])


def fresh_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A folder no earlier run has used (for writers that refuse to overwrite)."""
    return "/".join([shared_dir(spark), ROOT, input_tag(folder), *parts, uuid.uuid4().hex])
