"""Document fingerprints from closed syncmers.

A text is read in units of up to ``UNIT_CHARACTERS`` plain letters and digits, or one character of any
other kind, so that short texts and texts without blanks have units too. Each run of ``K`` consecutive
units is chosen or not by its own units alone: it is an anchor when the smallest hash among them belongs
to its first or its last one. The same passage therefore has the same anchors in every document, whatever
surrounds it, and an edit only moves the anchors it touches.

A fingerprint lists all anchors of a text in order. Each is a mark of 8 hexadecimal digits: 7 of the
anchor's hash and one for the distance to the next anchor, so that a mark says what stands there and where
its neighbour is. Two texts are compared by their fingerprints alone, and a passage counts wherever it
stands: a short text inside a very long one is found whole. A text of only a few words has one or two
marks, and an edit may leave none of them.

Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import WORD

K = 6
UNIT_CHARACTERS = 4
UNIT = f"[A-Za-z0-9]{{1,{UNIT_CHARACTERS}}}|{WORD[:-1]}"
#: Longer distances between anchors count as this one. The last anchor of a text has distance 0.
MOST_APART = 15


def _is_anchor(i: Column) -> Column:
    """Whether the run at ``i`` of the column ``units`` (hashes) is a closed syncmer."""
    ends = F.least(F.get("units", i), F.get("units", i + K - 1))
    return ends <= F.least(*[F.get("units", i + j) for j in range(1, K - 1)])


def _mark(value: Column, apart: Column) -> Column:
    """28 bits of the hash and 4 of the distance, in one whole number."""
    high = F.shiftleft(F.shiftrightunsigned(value, 36), 4)
    return high.bitwiseOR(apart)


def with_marks(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the marks of column ``text`` in order, as whole numbers.

    A text without an anchor has one mark, of all its units; one without units has none.
    """
    read = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(UNIT), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(F.size("units") - K, F.lit(0)))
    found = F.when(F.size("units") >= K, F.filter(starts, _is_anchor))

    def mark(i: Column, n: Column) -> Column:
        apart = F.least(F.get("places", n + 1) - i, F.lit(MOST_APART))
        apart = F.when(n + 1 < F.size("places"), apart).otherwise(0)
        return _mark(F.xxhash64(*[F.get("units", i + j) for j in range(K)]), apart.cast("bigint"))

    whole = F.array(_mark(F.xxhash64("units"), F.lit(0).cast("bigint")))
    return (
        df.select("*", F.transform(read, lambda unit: F.xxhash64(unit)).alias("units"))
        .select("*", found.alias("places"))
        .select(
            *df.columns,
            F.when(F.size("units") == 0, F.slice(whole, 1, 0))
            .when(F.coalesce(F.size("places"), F.lit(0)) <= 0, whole)
            .otherwise(F.transform("places", mark))
            .alias(out),
        )
    )


def fingerprint(marks: str) -> Column:
    """The marks as text, 8 hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 8, "0")), ""))


def marks_of(fingerprint: str) -> Column:
    """The marks of a stored fingerprint."""
    digits = F.regexp_extract_all(fingerprint, F.lit("[0-9a-f]{8}"), F.lit(0))
    return F.transform(digits, lambda d: F.conv(d, 16, 10).cast("bigint"))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct marks of the text with fewer of them that the other one has too, 0 to 1;
    1 if neither has any. ``a`` and ``b`` are columns of marks."""
    sizes = [F.size(F.array_distinct(marks)) for marks in (a, b)]
    fewer = F.least(*sizes)
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(fewer == 0, 0.0)
        .otherwise(F.size(F.array_intersect(a, b)) / fewer)
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``fingerprint``. NULL texts count as empty, and
    texts without a character other than blanks have an empty fingerprint."""
    marked = with_marks(docs.select("doc_id", "text"), "text", "marks")
    return marked.select("doc_id", fingerprint("marks").alias("fingerprint"))
