"""Seeded, partitioning-independent randomness.

``rand(seed)`` depends on how rows are split into partitions, so a retried task or another
cluster size would draw differently. Draws here hash the row's own key together with a seed and a
per-purpose salt instead: the same inputs give the same draws anywhere.

The hash is Spark's ``xxhash64`` of ``'<seed>:<salt>'`` and the key columns as text, masked to a
non-negative 60-bit integer. ``xxhash64`` runs inside generated code and is far cheaper per row
than a cryptographic digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """A non-negative 60-bit integer hash of ``seed``, ``salt`` and the key columns."""
    parts: list[Column] = [F.lit(f"{seed}:{salt}")]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        # A NULL would be skipped by the hash; a marker keeps (NULL, 'a') apart from ('a', NULL).
        parts.append(F.coalesce(c.cast("string"), F.lit("\u0000")))
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def seeded_unit(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) from the seeded hash."""
    return seeded_hash(seed, salt, *keys).cast("double") / F.lit(float(2**HASH_BITS))
