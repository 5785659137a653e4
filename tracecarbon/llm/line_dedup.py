"""Removal of lines that many documents share.

Lines are compared by a normalised key.  The keys of each document are
exploded, hashed and counted once per document; lines whose key reaches the
threshold are dropped everywhere and the remaining ones are joined again in
their order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecarbon.sources.files import written_table

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at both ends, with ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    only_ascii = F.char_length(bare) == F.octet_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashes(key: Column) -> dict[str, Column]:
    # Two independent 64-bit hashes: keys of different lines do not meet by chance.
    return {"_h1": F.xxhash64(key), "_h2": F.xxhash64(F.lit(1), key)}


def common_lines(documents: DataFrame, text_col: str = "text", min_documents: int = 10,
                 min_chars: int = 1) -> DataFrame:
    """Hashes ``_h1, _h2`` of the line keys found in at least ``min_documents`` rows."""
    keys = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), line_key))
    return (
        documents.select(F.explode(keys).alias("_key"))
        .filter(F.char_length("_key") >= max(1, min_chars))
        .select(*(h.alias(name) for name, h in _hashes(F.col("_key")).items()))
        .groupBy("_h1", "_h2").count()
        .filter(F.col("count") >= min_documents)
        .drop("count")
    )


def drop_common_lines(documents: DataFrame, text_col: str = "text", min_documents: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Drop every line that occurs in at least ``min_documents`` documents.

    The text is split at line feeds; a line's key is the line without white
    space at both ends and with A-Z in lower case.  Keys shorter than
    ``min_chars`` characters (blank lines always) are kept.  ``text_col``
    holds the remaining lines; new columns ``n_lines`` and ``n_dropped`` count
    the lines before dropping and those dropped, and replace input columns of
    these names.

    Each row counts as one document, equal rows too.  A NULL or empty text is
    one empty line and becomes an empty text, as does a text that loses every
    line.  An empty table stays empty.
    """
    common = written_table(common_lines(documents, text_col, min_documents, min_chars), "common-lines")
    other = [c for c in documents.columns if c not in (text_col, "n_lines", "n_dropped")]
    lines = (
        documents.select(F.monotonically_increasing_id().alias("_row"), F.struct(*other).alias("_other"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .select("_row", "_other", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
        .withColumn("_other", F.when(F.col("_at") == 0, F.col("_other")))
        .withColumns(_hashes(line_key(F.col("_line"))))
    )
    marked = lines.join(common.withColumn("_common", F.lit(True)), ["_h1", "_h2"], "left")
    kept = F.when(F.col("_common").isNull(), F.struct("_at", "_line"))
    whole = marked.groupBy("_row").agg(
        F.first("_other", ignorenulls=True).alias("_other"),
        F.array_sort(F.collect_list(kept)).alias("_kept"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("_common").alias("n_dropped"),
    )
    text = F.array_join(F.col("_kept._line"), "\n")
    columns = [text.alias(c) if c == text_col else F.col("_other")[c].alias(c)
               for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return whole.select(*columns, "n_lines", "n_dropped")
