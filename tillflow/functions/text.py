"""Text expressions: case- and accent-insensitive matching, and search tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schema import FOLD_COLLATION

# Default search stopwords of three or more letters (the common English and
# web words a full-text index skips by default).
STOPWORDS = (
    "about", "are", "com", "for", "from", "how", "that", "the", "this", "und",
    "was", "what", "when", "where", "who", "will", "with", "www",
)
MIN_TOKEN = 3
MAX_TOKEN = 84
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def folded(col: str | Column) -> Column:
    """``col`` under a collation that ignores case and accents but not blanks."""
    return F.collate(F.col(col) if isinstance(col, str) else col, FOLD_COLLATION)


def with_fold_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: one plain string shared by every value of ``col`` that is
    equal ignoring case and accents (the smallest such value in ``df``).

    Plain keys can be hashed, windowed and joined like any id; nulls stay null.
    """
    reps = (
        df.where(F.col(col).isNotNull())
        .select(folded(col).alias("_fold"), F.col(col).alias("_value"))
        .groupBy("_fold")
        .agg(F.min("_value").alias(out))
    )
    return df.join(reps, folded(df[col]) == reps["_fold"], "left").drop("_fold")


def search_terms(col: str | Column, stopwords: tuple[str, ...] = STOPWORDS,
                 min_len: int = MIN_TOKEN, max_len: int = MAX_TOKEN) -> Column:
    """Array of the search terms of a text column, in order, repeats kept.

    Terms are maximal runs of letters, digits and underscore, lower-cased,
    between ``min_len`` and ``max_len`` characters, and not stopwords.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Lower-casing can split a letter in two, so terms are cut out first.
    tokens = F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.lower)
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    return F.filter(
        tokens,
        lambda t: (F.char_length(t) >= min_len) & (F.char_length(t) <= max_len) & ~F.array_contains(stop, t),
    )


def digits_only(col: str | Column) -> Column:
    """The value as a whole number if it is one or more ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))
