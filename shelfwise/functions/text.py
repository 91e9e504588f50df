"""String column expressions with the exact semantics the catalog tools use.

Everything here is a composition of built-in Spark SQL functions, so it runs
inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width ASCII forms U+FF01..U+FF5E fold to U+0021..U+007E; the
# ideographic space U+3000 folds to a plain space.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

# Characters U+0000..U+0020: what a C-style trim removes from both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes spaces only; this also removes tabs, carriage
    returns and other control characters, but keeps U+3000 and U+00A0.
    """
    return F.btrim(col_of(c), F.lit(CONTROL_CHARS))


def fold_full_width(c: str | Column) -> Column:
    """Map full-width letters, digits and punctuation to ASCII."""
    return F.translate(col_of(c), FULL_WIDTH, HALF_WIDTH)


def normalize_term(c: str | Column) -> Column:
    """Normalise dictionary terms and text before matching.

    Full-width forms fold to ASCII, then Unicode lower-case, then control
    characters and spaces are stripped at both ends.
    """
    return strip_control(F.lower(fold_full_width(c)))


def split_fields(c: str | Column, separator_regex: str) -> Column:
    """Split at every separator after removing separators at the end.

    Fields are the same as :func:`split_keep_inner` gives, except that a
    string of separators only yields one empty field instead of none; use
    it where only "enough fields" matters.  Being one unconditional
    expression, Spark computes it once per row however many fields are read.
    """
    value = col_of(c)
    if len(separator_regex) == 1 and separator_regex not in _REGEX_SPECIAL:
        # A one-character separator: a plain right trim, no regex needed.
        trimmed = F.rtrim(value, F.lit(separator_regex))
    else:
        # \z, not $: $ also matches before a final line terminator.
        trimmed = F.regexp_replace(value, f"(?:{separator_regex})+\\z", "")
    return F.split(trimmed, separator_regex, -1)


def split_keep_inner(c: str | Column, separator_regex: str) -> Column:
    """Split at every separator, dropping empty pieces at the end only.

    This is the classic line-splitting rule of text tools: ``a\\t\\tb\\t\\t``
    gives ``[a, "", b]``; an empty string gives one empty piece; a string of
    separators only gives no pieces.
    """
    value = col_of(c)
    fields = split_fields(value, separator_regex)
    only_separators = (F.size(fields) == 1) & (F.get(fields, 0) == "") & (value != "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(fields)


def piece(parts: Column, index: int) -> Column:
    """Zero-based element of an array, null when it is too short."""
    return F.get(parts, index)


def strict_int(c: str | Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer.

    Anything else (spaces, decimals, full-width digits, overflow) is null.
    """
    value = col_of(c)
    return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("int"))


def whitespace_words(c: str | Column) -> Column:
    """Lower-case and split at every whitespace character.

    Empty pieces at the end are dropped and inner empty pieces kept, so two
    spaces in a row give an empty word, as a whitespace tokenizer does.
    """
    return split_keep_inner(F.lower(col_of(c)), r"\s")
