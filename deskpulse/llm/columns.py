"""Column expressions shared by the text operators (all evaluated in the JVM)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of running text: anything between ASCII white space.
SPACE_WORD = r"[^\x20\x09-\x0D]+"
# Words of letters and digits: lower-case ASCII letters, digits and every non-ASCII character.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ROW_KEY = ["_key_a", "_key_b"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; ``lower`` does the same, faster, on pure ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def words(text: Column, pattern: str) -> Column:
    """Array of all matches of ``pattern``; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may inline an expression into a lambda, where it would run once
    per array element; binding it as a lambda variable rules that out.
    """
    return F.transform(F.array(value), body)[0]


def positions(n: Column) -> Column:
    """0, 1, ..., n - 1 (empty for n <= 0)."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def gram_hashes(word_hashes: Column, k: int) -> Column:
    """64-bit hash of every run of ``k`` consecutive words, given the words' hashes as a bound array."""
    return F.transform(
        positions(F.size(word_hashes) - (k - 1)),
        lambda i: F.xxhash64(*[F.get(word_hashes, i + j) for j in range(k)]),
    )


def group_key(value: Column) -> Column:
    """A never-null text key that sorts by code point, with missing values last."""
    return F.when(value.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), value.cast("string")))


def with_row_key(docs: DataFrame, *cols: str) -> DataFrame:
    """Add a never-null 128-bit key of ``cols`` that joins results back to their rows.

    Rows equal in ``cols`` share a key and, being equal, share their results; so
    missing and repeated identifiers need no special case.
    """
    return docs.withColumns(
        {ROW_KEY[0]: F.xxhash64(*cols), ROW_KEY[1]: F.xxhash64(F.lit(7), *reversed(cols))}
    )


def packed(docs: DataFrame, name: str = "_row") -> DataFrame:
    """All columns of ``docs`` inside one struct, so that helper columns can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name))


def unpacked(df: DataFrame, replaced: dict[str, Column], name: str = "_row") -> DataFrame:
    """The columns of a packed row with ``replaced`` ones set or appended."""
    own = df.schema[name].dataType.names
    kept = [replaced[c].alias(c) if c in replaced else F.col(name)[c].alias(c) for c in own]
    return df.select(*kept, *[v.alias(c) for c, v in replaced.items() if c not in own])


def bounded_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """At most ``rows`` rows of ``df``, drawn by the hash of ``key``; all of them if there are no more.

    Thinning by hash comes first, so the final cut sees about ``rows`` rows in all
    and not that many per partition.
    """
    share = min(1.0, 1.1 * rows / max(1, df.count()))
    drawn = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    return df.where(drawn).orderBy(F.xxhash64(*key), *key).limit(rows)
