"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set when more than half of the document's
word shingles hash to a value with that bit. Similar documents get fingerprints
that differ in few bits.

Fingerprints within a given distance are found without comparing all pairs: the
64 bits are cut into segments, and two fingerprints that differ in few bits must
nearly agree in at least one of them. Each fingerprint therefore looks up, per
segment, every key inside a small Hamming ball, and the complete distance decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from .common import arrow_column, stored

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(shingle, len(words)) :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column."""
    make = lambda: lambda texts: [fingerprint(t, shingle) for t in texts]
    return arrow_column(make, "long", pa.int64())(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def segment_plan(distance: int, segments: int) -> list[tuple[int, list[int]]]:
    """Mask and bit flips to look up for each segment.

    The radii add up to distance + 1 - segments used, so two fingerprints that
    exceed the radius in every segment differ in more than `distance` bits.
    """
    share, rest = divmod(distance + 1, segments)
    edges = [BITS * i // segments for i in range(segments + 1)]
    plan = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = share - 1 + (i < rest)
        flips = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(range(low, high), r)]
        if flips:
            plan.append((_signed(sum(1 << b for b in range(low, high))), [_signed(x) for x in flips]))
    return plan


def close_pairs(prints: DataFrame, distance: int = 2, segments: int = 2, full: int = 512) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most `distance` bits apart, directly or through others.

    `prints` has one long column `fp` without repeats. A table entry shared by
    more than `full` fingerprints would make a candidate of every pair of them.
    Fingerprints that meet such an entry are linked in another exact way: with
    any `distance` bits blanked out, those that become equal are linked to the
    smallest of them, which costs each a fixed number of rows.

    The lookups are many times the fingerprints, which Spark does not foresee,
    so they are always shuffled and never broadcast.
    """
    fp = F.col("fp")
    plan = segment_plan(distance, segments)
    union = lambda frames: reduce(DataFrame.union, frames)
    own = lambda mask: fp.bitwiseAND(F.lit(mask))
    table = union([prints.select(F.lit(i).alias("s"), own(m).alias("k"), fp.alias("b")) for i, (m, _) in enumerate(plan)])
    probes = union([
        prints.select(F.lit(i).alias("s"), fp.alias("a"), F.explode(F.array(*[F.lit(x) for x in flips])).alias("x"))
        .select("s", F.col("a").bitwiseAND(F.lit(m)).bitwiseXOR(F.col("x")).alias("k"), "a")
        for i, (m, flips) in enumerate(plan)
    ])
    crowded = stored(table.groupBy("s", "k").count().where(F.col("count") > full).select("s", "k"), "crowded")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    match = lambda p: p.alias("p").join(table.hint("merge").alias("t"), (F.col("p.s") == F.col("t.s")) & (F.col("p.k") == F.col("t.k")) & near).select("a", "b")
    if crowded.isEmpty():
        return match(probes)
    met = probes.join(crowded, ["s", "k"], "left_semi").select(F.col("a").alias("fp")).distinct()
    blanked = stored(met, "met").select("fp", F.lit(0).cast("long").alias("mask"), F.lit(-1).alias("bit"))
    for i in range(distance):
        later = F.sequence(F.col("bit") + 1, F.lit(BITS - distance + i))
        blanked = blanked.select("fp", "mask", F.explode(later).alias("bit"))
        blanked = blanked.select("fp", F.expr("mask | shiftleft(1L, bit)").alias("mask"), "bit")
    blanked = blanked.select("mask", fp.bitwiseAND(F.bitwise_not("mask")).alias("k"), "fp")
    groups = blanked.groupBy("mask", "k").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all")).where(F.size("all") > 1)
    linked = groups.select("a", F.explode("all").alias("b")).where("a != b").distinct()
    return match(probes.join(crowded, ["s", "k"], "left_anti")).union(linked)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Key, fingerprint (long `fp`) and component_id of every row of `docs`.

    component_id is the smallest key that links of at most `distance` bits
    reach. Null and empty texts have fingerprint 0 and are linked like others.
    A row with a null key never gives its component a name. Every table here
    grows with the corpus, so none is broadcast.
    """
    prints = stored(docs.select(F.col(key), fingerprint_of(F.col(text), shingle).alias("fp")), "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = components(close_pairs(firsts.select("fp"), distance))
    rooted = firsts.join(roots.hint("merge"), firsts.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names.hint("merge"), "root").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select(key, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document, over three-word shingles and two bits."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
