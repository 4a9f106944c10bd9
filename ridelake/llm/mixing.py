"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Whole passes over a source come first; what is left of
its target is drawn. Every document has an exponential random key, scaled by its quality, so that
better documents tend to come earlier; documents are taken in key order until their words reach
the rest of the target.

A source may hold a third of all documents, so its order is never built in one task: keys fall into
``BINS`` ranges, the words of each range are summed first, and running totals are only taken inside
a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import WORD, documents, keep_rows, staged, text_digest
from ridelake.operators.numbering import index_in_key_order

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BINS = 4096
#: The mean length in characters, with one blank, of words in ordinary prose.
PROSE_WORD = 6.0


def prose_quality(n_chars: Column, n_words: Column) -> Column:
    """A quality in (0, 1]: 1 for ordinary word lengths, less the further the mean is from it."""
    mean = n_chars / F.greatest(n_words, F.lit(1))
    return 1 / (1 + F.abs(mean - PROSE_WORD) / PROSE_WORD)


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """``source``, ``place``, ``source_size``, ``target`` from ``source`` and ``size`` of rows.

    Sources by name, NULL last, take ``weights`` in turn and share ``total_share`` of all words.
    No target is above ``most_passes`` times its source; the excess is shared out again by weight
    until none is. Each round is one row of sums, whatever the number of sources.
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    named = totals.where("source is not null")
    places = index_in_key_order(named, "source", "place").unionByName(
        totals.where("source is null").withColumn("place", F.lit(named.count()))
    )
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    sources = staged(places.withColumn("weight", weight), "source-weights")
    most = F.col("source_size") * most_passes
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= most
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(full).alias("capped"),
            F.sum(F.when(full, most).otherwise(0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped = row["capped"]
        level = (row["words"] * total_share - row["given"]) / row["weight"]
    target = F.least(F.col("weight") * level, most.cast("double"))
    return sources.select("source", "place", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_passes: int = MOST_PASSES,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``digest``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies``, ``taken``; one row per row of ``docs``.

    ``size`` counts words (NULL and empty texts: 0). Documents are taken whole, so a source's
    words are within half a document of its target. Keys are seeded hashes of id and text: a rerun
    gives the same mix. Documents without words are taken in the same order and add none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("bigint")
    sized = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        "source",
        size.alias("size"),
        F.length(text).alias("n_chars"),
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "digest"), F.lit(1 << 52)) + 0.5
    key = -F.log(draw / float(1 << 52)) / prose_quality(F.col("n_chars"), F.col("size"))
    rows = staged(sized.select("*", key.alias("key")).drop("n_chars"), "document-sizes")
    targets = staged(source_targets(rows, weights, total_share, most_passes), "source-targets")
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    placed = (
        rows.alias("r")
        .join(targets.alias("t"), same)
        .select("r.*", "place", "source_size", "target")
        .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int"))
    )
    by_bin = Window.partitionBy("place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = staged(
        placed.groupBy("place", "bin")
        .agg(F.sum("size").alias("words"))
        .select("place", "bin", F.coalesce(F.sum("words").over(by_bin), F.lit(0)).alias("before")),
        "key-ranges",
    )
    inside = Window.partitionBy("place", "bin").orderBy("key", "doc_id", "digest")
    reached = F.col("before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    passes = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(0)
    left = F.col("target") - F.col("passes") * F.col("source_size")
    drawn = (left > 0) & (F.col("reached") - F.col("size") / 2 <= left)
    return (
        placed.join(bins, ["place", "bin"])
        .select("*", reached.alias("reached"), passes.alias("passes"))
        .withColumn("copies", (F.col("passes") + drawn.cast("int")).cast("int"))
        .select(
            "doc_id",
            "digest",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, all columns unchanged."""
    return keep_rows(docs, plan_mix(docs))


def mixing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words does a weighted mix of the sources take from each document?"""
    return plan_mix(documents(spark, base_dir)).drop("digest", "source", "copies")
