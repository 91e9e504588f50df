"""Parse labelled and unlabelled corpus lines.

Labelled lines come in three layouts: ``text<TAB>label`` (the usual one),
``label<TAB>text`` and ``label`` + ``AL:`` + ``text``.  Lines split at every
separator, empty pieces at the end are dropped, and a line needs at least
two pieces.  The text is stripped of U+0000-U+0020 at both ends; the label
must be an optional sign and ASCII digits within the 32-bit range.  Label 0
is the real class "other", so bad lines are never recognised by label.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import piece, split_fields, strict_int, strip_control

TAB = "\t"
AL_SEPARATOR = "AL:"

# Folder prefixes of the corpus layouts.
TEXT_FIRST_FOLDERS = ("corpus/leaf/", "corpus/other/")
LABEL_FIRST_FOLDER = "corpus/label_first/"
AL_FOLDER = "corpus/al/"


def _outcome_columns(value, separator: str, label_first: bool):
    parts = split_fields(value, re.escape(separator) if separator != TAB else TAB)
    raw_label = piece(parts, 0 if label_first else 1)
    text = strip_control(piece(parts, 1 if label_first else 0))
    label = strict_int(raw_label)
    reason = (
        F.when(F.size(parts) < 2, F.lit("too_few_fields"))
        .when(label.isNull(), F.lit("bad_label"))
        .when(text == "", F.lit("empty_text"))
    )
    return text, label, reason


def label_outcomes(lines: DataFrame, separator: str = TAB, label_first: bool = False) -> DataFrame:
    """Every line with ``text``, ``label`` and ``reason`` (null when accepted)."""
    text, label, reason = _outcome_columns(F.col("value"), separator, label_first)
    return lines.select("*", text.alias("text"), label.alias("label"), reason.alias("reason"))


def layout_outcomes(lines: DataFrame) -> DataFrame:
    """Outcomes for mixed corpus folders, choosing the layout by file name."""
    v = F.col("value")
    tf_text, tf_label, tf_reason = _outcome_columns(v, TAB, False)
    lf_text, lf_label, lf_reason = _outcome_columns(v, TAB, True)
    al_text, al_label, al_reason = _outcome_columns(v, AL_SEPARATOR, True)
    is_lf = F.col("file_name").startswith(LABEL_FIRST_FOLDER)
    is_al = F.col("file_name").startswith(AL_FOLDER)

    def pick(a, b, c):
        return F.when(is_lf, b).when(is_al, c).otherwise(a)

    return lines.select(
        "*",
        pick(tf_text, lf_text, al_text).alias("text"),
        pick(tf_label, lf_label, al_label).alias("label"),
        pick(tf_reason, lf_reason, al_reason).alias("reason"),
    )


def parse_labeled(lines: DataFrame, separator: str = TAB, label_first: bool = False) -> DataFrame:
    """Accepted labelled lines as ``<line columns>, text, label``."""
    keep = [c for c in lines.columns if c != "value"]
    return (
        label_outcomes(lines, separator, label_first)
        .where(F.col("reason").isNull())
        .select(*keep, "text", "label")
    )


def parse_label_first(lines: DataFrame) -> DataFrame:
    """Label-first lines: tab layout or ``AL:`` layout, chosen by folder."""
    keep = [c for c in lines.columns if c != "value"]
    return (
        layout_outcomes(lines)
        .where(F.col("reason").isNull())
        .select(*keep, "text", "label")
    )


def parse_unlabeled(lines: DataFrame) -> DataFrame:
    """Unlabelled lines for scoring as ``<line columns>, text, product_id``.

    Piece 1 is the text (stripped), piece 2 the product id (unchanged, null
    when absent).  Lines with empty text are dropped.
    """
    keep = [c for c in lines.columns if c != "value"]
    parts = split_fields("value", TAB)
    return (
        lines.select(*keep, strip_control(piece(parts, 0)).alias("text"), piece(parts, 1).alias("product_id"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    )


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Concatenate corpora by column name, keeping every duplicate line."""
    out = corpora[0]
    for df in corpora[1:]:
        out = out.unionByName(df)
    return out
