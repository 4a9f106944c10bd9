"""Exact de-duplication by naming blocks of text with integers.

Texts are cut into blocks of a fixed number of characters. The distinct blocks are sorted, by a
64-bit address and then by their characters, and each gets its place in that order as its integer
name. Adjacent names of a document are then paired, the distinct pairs are sorted and named in the
same way, and so on until every document has a single name. Two documents have the same name and
number of blocks only if their texts are identical: no step trusts a hash, since blocks that share
an address are told apart by their characters.

Text travels once, after each task has dropped the repeats it holds; everything later moves
integers. A block or pair that a third of all documents share is one row of the sorted table, and
the join that hands its name back can be split by adaptive execution.

Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.tables import documents, keep_rows, staged, text_digest
from ridelake.operators.numbering import index_in_key_order, running_total_in_key_order

BLOCK_CHARS = 8192


def _blocks(docs: DataFrame, block_chars: int, address: Callable[[Column], Column]) -> DataFrame:
    """One row per block: ``doc_id``, ``digest``, ``blocks`` (their number), ``place``,
    ``address`` and ``block``. An empty text is one empty block."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(cut)
    # Cut once per document, before the blocks become rows: a long text must not travel with each.
    return (
        docs.select("doc_id", text_digest().alias("digest"), blocks.alias("cut"))
        .select(
            "doc_id", "digest", F.size("cut").alias("blocks"), F.posexplode("cut").alias("place", "block")
        )
        .withColumn("address", address(F.col("block")))
    )


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``blocks``, ``place`` and the block's integer ``name``."""
    by_address = blocks.groupBy("address").agg(
        F.array_sort(F.collect_set("block")).alias("twins")
    )
    sorted_blocks = staged(
        by_address.select(
            "address",
            F.size("twins").alias("n"),
            F.when(F.size("twins") > 1, F.col("twins")).alias("twins"),
        ),
        "sorted-blocks",
    )
    first = running_total_in_key_order(
        sorted_blocks.select("address", "n"), "address", F.col("n"), "name"
    ).select("address", "name")
    placed = blocks.drop("block").withColumn("twin", F.lit(0))
    twins = sorted_blocks.where("n > 1").select("address", F.posexplode("twins"))
    if not twins.isEmpty():
        twins = twins.withColumnsRenamed({"pos": "twin", "col": "block"})
        placed = (
            blocks.join(twins, ["address", "block"], "left")
            .drop("block")
            .withColumn("twin", F.coalesce("twin", F.lit(0)))
        )
    return placed.join(first, "address").select(
        "doc_id", "digest", "blocks", "place", (F.col("name") + F.col("twin")).alias("name")
    )


def _name_pairs(named: DataFrame) -> DataFrame:
    """Replace adjacent names by the name of their pair; an odd last name is paired with -1."""
    side = F.col("place") % 2
    pairs = named.groupBy(
        "doc_id", "digest", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")
    ).agg(
        F.struct(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        ).alias("pair")
    )
    names = index_in_key_order(pairs.select("pair").distinct(), "pair", "name")
    return pairs.join(names, "pair").select("doc_id", "digest", "blocks", "place", "name")


def name_documents(
    docs: DataFrame,
    block_chars: int = BLOCK_CHARS,
    address: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``doc_id``, ``digest``, ``blocks`` and ``name`` per distinct document row.

    Texts are equal exactly when ``blocks`` and ``name`` are. The result does not depend on
    ``address``, which only spreads the sort.
    """
    named = staged(_name_blocks(_blocks(docs, block_chars, address)), "block-names")
    finished = named.where("blocks = 1").distinct()
    open_ = named.where("blocks > 1")
    longest = named.agg(F.max("blocks")).first()[0] or 1
    left = longest
    while left > 1:
        open_ = staged(_name_pairs(open_), "pair-names")
        left = (left + 1) // 2
    return finished.unionByName(open_).drop("place")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``.

    Texts are equal when identical character by character; NULL counts as empty. The largest
    ``doc_id`` of equal texts stays (``keep_id``; NULL only if every ``doc_id`` is). Of rows that
    repeat both id and text, one stays. An empty table gives an empty result.
    """
    names = staged(name_documents(docs, block_chars), "document-names")
    rows = docs.groupBy("doc_id", text_digest().alias("digest")).agg(F.count("*").alias("rows"))
    key = [F.col("r.doc_id").eqNullSafe(F.col("n.doc_id")), F.col("r.digest") == F.col("n.digest")]
    named = staged(
        rows.alias("r").join(names.alias("n"), key).select("r.*", "n.blocks", "n.name"),
        "named-rows",
    )
    groups = staged(
        named.groupBy("blocks", "name")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    copy = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")
    return (
        named.join(groups, ["blocks", "name"], "left")
        .select("*", copy)
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            (
                F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")) & (F.col("copy") == 1)
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs, block_chars).where("kept")
    digest = F.unhex("text_sha256").alias("digest")
    return keep_rows(docs, kept.select("doc_id", digest, F.lit(1).alias("copies")))


def exact_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays?"""
    return exact_duplicates(documents(spark, base_dir))
