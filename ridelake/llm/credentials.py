"""Secrets in text: plain patterns, and credentials whose parts only matter together.

Three kinds of span are secrets on their own: an assignment to a name such as ``password`` whose
value is long enough, a cloud access identifier, and a long run of hexadecimal digits.

Other candidates are too weak to report alone: a short assigned password, or a bare 40-character
key. They are reported when the parts that complete the credential stand in the same scope, a
stretch of text around the candidate: a bare key needs an access identifier; a short password
needs an account name and an endpoint. All parts of a document are put in text order, and a range
window around each candidate tells whether its complements are there, so no pairs are ever formed.

Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import documents, staged, text_digest

SECRET_NAME = r"(password|passwd|secret|token|api_?key)"
ASSIGNED = r"[\"']?\x20*[:=]\x20*[\"']?"
ASSIGNMENT = f"(?i){SECRET_NAME}{ASSIGNED}([A-Za-z0-9+/_.=-]+)"
ACCESS_ID = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
LEAST_VALUE = 12

#: The weak parts and their complements. "=" may stand before a key, as in NAME=key; behind one, it
#: is the padding of a longer value.
BARE_KEY = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ACCOUNT = f"(?i)\\b(?:user(?:_?name)?|login|account|client_id){ASSIGNED}[A-Za-z0-9@._-]+"
ENDPOINT = r"(?i)\b(?:[a-z][a-z0-9+]*://|(?:host|endpoint|server)[\"']?\x20*[:=]\x20*)[^\s\"'<>]+"
LEAST_WEAK_VALUE = 6
SCOPE_CHARS = 200
#: Matches whose positions are added up together.
BLOCK = 256

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "password", "key")


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _found(text: Column, pattern: str, group: int | None = None) -> Column:
    """Spans of all leftmost, non-overlapping matches: ``start``, ``end`` and, with ``group``, the
    ``size`` of that group. Positions are code points, ends exclusive.

    Splitting at the pattern gives the gaps between matches; their lengths and those of the
    matches add up to the positions. They are added up in blocks, since a list that grows by one
    element is copied each time.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = (
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group is not None else matches
    )
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(matches, lambda match: F.length(match)).alias("match"),
        F.transform(sizes, lambda value: F.length(value)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,size:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["match"]
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("size"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(x["match"].isNull(), state["spans"])
            .otherwise(F.array_append(state["spans"], span))
            .alias("spans"),
        )

    def in_blocks(steps: Column) -> Column:
        most = F.floor(F.greatest(F.size(steps) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(
            F.sequence(F.lit(0), most), lambda b: F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))
        )

    def positions(blocks: Column) -> Column:
        def length(total: Column, x: Column) -> Column:
            return total + x["gap"] + F.coalesce(x["match"], F.lit(0))

        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), length))
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(
            lengths,
            first,
            lambda state, n: F.struct(
                (state["at"] + n).alias("at"),
                F.array_append(state["starts"], state["at"]).alias("starts"),
            ),
            lambda state: state["starts"],
        )

        def spans(block: Column, start: Column) -> Column:
            begin = F.struct(start.alias("at"), none.alias("spans"))
            return F.aggregate(block, begin, step, lambda state: state["spans"])

        return F.flatten(F.zip_with(blocks, starts, spans))

    spans = _bound(_bound(steps, in_blocks), positions)
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(none)


def _parts(docs: DataFrame) -> DataFrame:
    """Per row: every secret, weak candidate and complement, as arrays of spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        _found(text, ASSIGNMENT, 2).alias("assigned"),
        _found(text, ACCESS_ID).alias("access"),
        _found(text, HEX_RUN).alias("hex"),
        _found(text, BARE_KEY).alias("keys"),
        _found(text, ACCOUNT).alias("accounts"),
        _found(text, ENDPOINT).alias("endpoints"),
    )

    def value_size(least: int, below: int | None = None) -> Column:
        return F.filter(
            "assigned",
            lambda x: (x["size"] >= least) & (x["size"] < below if below else F.lit(True)),
        )

    return found.select(
        "doc_id",
        "digest",
        value_size(LEAST_VALUE).alias("assign"),
        "access",
        "hex",
        value_size(LEAST_WEAK_VALUE, LEAST_VALUE).alias("password"),
        F.col("keys").alias("key"),
        "accounts",
        "endpoints",
    )


def _named(kind: str, spans: str | Column) -> Column:
    """Spans with the kind's place in ``KINDS``, ready to sort."""
    return F.transform(
        spans,
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")
        ),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            F.sort_array(spans),
            lambda x: F.concat_ws(
                ":",
                F.get(kinds, x["kind"]),
                x["start"].cast("string"),
                x["end"].cast("string"),
            ),
        ),
        ",",
    )


def link_parts(parts: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Weak candidates whose complements stand within ``scope_chars`` characters:
    ``doc_id``, ``digest``, ``linked`` (array of start, kind, end)."""
    roles = {"password": "password", "key": "key", "access": "access"}
    roles |= {"accounts": "account", "endpoints": "endpoint"}

    def tagged(column: str, role: str) -> Column:
        return F.transform(
            column,
            lambda x: F.struct(
                F.lit(role).alias("role"), x["start"].alias("start"), x["end"].alias("end")
            ),
        )

    all_parts = F.concat(*[tagged(column, role) for column, role in roles.items()])
    completable = ((F.size("key") > 0) & (F.size("access") > 0)) | (
        (F.size("password") > 0) & (F.size("accounts") > 0) & (F.size("endpoints") > 0)
    )
    rows = (
        parts.where(completable)
        .dropDuplicates(["doc_id", "digest"])
        .select("doc_id", "digest", F.inline(all_parts))
    )
    scope = (
        Window.partitionBy("doc_id", "digest")
        .orderBy("start")
        .rangeBetween(-scope_chars, scope_chars)
    )

    def near(role: str) -> Column:
        return F.max(F.col("role") == role).over(scope)

    linked = rows.select(
        "*",
        near("access").alias("has_access"),
        near("account").alias("has_account"),
        near("endpoint").alias("has_endpoint"),
    ).where(
        "(role = 'key' and has_access) or (role = 'password' and has_account and has_endpoint)"
    )
    kind = F.when(F.col("role") == "key", KINDS.index("key")).otherwise(KINDS.index("password"))
    return linked.groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("linked")
    )


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, counts ``n_assign``, ``n_access``, ``n_hex``,
    ``n_linked``, ``base_spans`` (the first three kinds) and ``spans`` (all).

    Spans read ``kind:start:end``, joined by commas. NULL and empty texts have none; rows that
    repeat both id and text get the same result.
    """
    parts = staged(_parts(docs), "credential-parts")
    linked = staged(link_parts(parts, scope_chars), "linked-credentials")
    base = F.concat(*[_named(kind, kind) for kind in KINDS[:3]])
    same = F.col("p.doc_id").eqNullSafe(F.col("l.doc_id")) & (
        F.col("p.digest") == F.col("l.digest")
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    more = F.coalesce(F.col("linked"), none)
    return (
        parts.alias("p")
        .join(linked.alias("l"), same, "left")
        .select(
            "p.doc_id",
            *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]],
            F.size(more).cast("bigint").alias("n_linked"),
            _listed(base).alias("base_spans"),
            _listed(F.concat(base, more)).alias("spans"),
        )
    )


def secrets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold secrets, and where?"""
    return find_secrets(documents(spark, base_dir)).select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
        "n_linked",
    )
