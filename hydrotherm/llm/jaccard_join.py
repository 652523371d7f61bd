"""Documents whose sets of word shingles overlap: an exact Jaccard join, light sets and heavy sets apart.

Two sets of sizes a and b reach a Jaccard similarity of 0.8 when they share at least
4/9 (a + b) shingles. Small sets enumerate all their subsets of that size: sets with a
subset in common are similar, so a group of them is linked in a row instead of in
pairs. That costs too much for larger sets, which scan inverted lists of their rarest
shingles instead. Where the one way gets dearer than the other is worked out from the
corpus: subsets to enumerate against list entries to scan, summed over all sets of a size.

Sorted by any order that all sets share, two similar sets have a shingle in common among
the first fifth of each, so only those go into the lists. The order puts frequent shingles
last, which keeps lists short: a passage that many texts contain makes no list unless a text
has little else. How frequent shingles are is estimated from a part of the texts; that
decides how long the lists get, never which links are found. Complete sets are only built,
from their texts, for sets that meet in a list, and decide every link.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import components
from .common import arrow_column, by_slices, discard, save, split_words, stored

SHINGLE = 5
# Similarity as a fraction: NEAR / OF.
NEAR, OF = 4, 5
# Larger sets never enumerate subsets.
MOST_ENUMERATED = 24
# A key is common when it makes up at least one in COMMON of all, so there are at most COMMON such keys.
COMMON = 1 << 16
# Frequencies are counted in one of PART texts, and at most FREQUENT shingles are put last.
PART = 16
FREQUENT = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than `width` words are one shingle, none are an empty set."""
    words, bounds = split_words(texts)
    coded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    weight = _mix(np.arange(1, width + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for j in range(width if len(rolled) else 0):
        rolled += hashes[j : j + len(rolled)] * weight[j]
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            own = rolled[start : end - width + 1]
        else:
            own = sum((hashes[start + j : start + j + 1] * weight[j] for j in range(end - start)), np.zeros(min(end - start, 1), np.uint64)) + np.uint64(end - start)
        sets.append(np.unique(_mix(own)))
    return sets


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of sizes a and b share at least when they are similar."""
    return -(-NEAR * (a + b) // (NEAR + OF))


def prefix(n: int) -> int:
    """How many of the first shingles of a set of n are sure to hold one that a similar set has among its own."""
    return n - -(-NEAR * n // OF) + 1


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles and how many texts of a part of the different `texts` (t) hold each."""
    hashes = arrow_column(lambda: by_slices(lambda batch: _lists([s.view(np.int64) for s in shingle_sets(batch)])), "array<long>")
    part = texts.where(F.pmod(F.xxhash64("t"), F.lit(PART)) == 0).select("t").distinct()
    counts = stored(part.select(F.explode(hashes(F.col("t"))).alias("h")).groupBy("h").agg(F.count("*").alias("f")).where("f > 1"), "frequent-shingles")
    held, least = 0, None
    for f, shingles in sorted(counts.groupBy("f").count().collect(), reverse=True):
        held += shingles
        if held > FREQUENT:
            break
        least = f
    top = counts.where(F.col("f") >= least).toArrow() if least else pa.table({"h": pa.array([], pa.int64()), "f": pa.array([], pa.int64())})
    found, times = top["h"].to_numpy().view(np.uint64), top["f"].to_numpy()
    order = np.argsort(found)
    return found[order], times[order]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def _first_shingles(values: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The first shingles of a sorted set, frequent ones last; small sets are returned whole."""
    size = len(values) if len(values) <= MOST_ENUMERATED else prefix(len(values))
    if not len(frequent):
        return values[:size]
    at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
    count = np.where(frequent[at] == values, times[at], 0)
    return values[np.argsort(count, kind="stable")[:size]]


def _summaries(frequent: np.ndarray, times: np.ndarray):
    """Size, a 128-bit digest and the first shingles of each text's set."""

    def summaries(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        first = _lists([_first_shingles(s, frequent, times).view(np.int64) for s in sets])
        total = lambda f: pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), total(lambda s: s), total(lambda s: _mix(s + ODD)), first], ["n", "d1", "d2", "first"])

    return summaries


def _subset_keys(limit: int):
    """For each set of up to `limit` shingles, a key per subset that a similar set of each possible size shares."""

    def keys(batch: list) -> list:
        out = []
        for low in batch:
            values, found = np.array(low, np.int64).view(np.uint64), []
            n, total = len(values), values.sum(dtype=np.uint64)
            for other in range(-(-n * NEAR // OF), min(n * OF // NEAR, limit) + 1):
                left_out = n - least_overlap(n, other)
                if left_out < 0:
                    continue
                chosen = np.array(list(combinations(range(n), left_out)), np.int64).reshape(comb(n, left_out), left_out)
                code = np.uint64(min(n, other) * 1000 + max(n, other))
                for key in _mix((total - values[chosen].sum(1, dtype=np.uint64)) * ODD + code).view(np.int64).tolist():
                    found.append({"key": key, "other": other})
            out.append(found)
        return out

    return keys


def enumeration_cost(n: int, limit: int) -> int:
    """Subsets that a set of n shingles enumerates when sets of up to `limit` do."""
    return sum(comb(n, least_overlap(n, other)) for other in range(-(-n * NEAR // OF), min(n * OF // NEAR, limit) + 1) if least_overlap(n, other) <= n)


def boundary(sizes: dict[int, tuple[int, int]]) -> int:
    """Size up to which sets enumerate subsets, at the least total cost; `sizes` maps a size to its sets and the list entries that they scan."""
    costs = [sum(sizes[n][0] * enumeration_cost(n, limit) if n <= limit else sizes[n][1] for n in sizes) for limit in range(MOST_ENUMERATED + 1)]
    return int(np.argmin(costs))


def light_links(sets: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) among complete sets (set, n, first) of at most `limit` shingles; all sets that share a subset get connected."""
    keys = arrow_column(lambda: _subset_keys(limit), "array<struct<key:long,other:int>>", pa.list_(pa.struct([("key", pa.int64()), ("other", pa.int32())])))
    held = sets.where((F.col("n") > 0) & (F.col("n") <= limit)).select("set", "n", F.explode(keys(F.col("first"))).alias("k")).select("set", "n", "k.*")
    held = stored(held, "subsets")
    # Sets of one size are linked to the first of the other size, which connects both sides.
    first = held.groupBy("key", F.col("n").alias("other")).agg(F.min("set").alias("first"))
    return held.join(first, ["key", "other"]).where("set != first").select(F.least("set", "first").alias("a"), F.greatest("set", "first").alias("b")).distinct()


def _overlaps(batch: pa.Array) -> pa.Array:
    left, right = (batch.field(i).to_pylist() for i in (0, 1))
    sets = [(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right)]
    return pa.array([len(a) + len(b) - len(np.unique(np.concatenate([a, b]))) for a, b in sets], pa.int64())


def attach(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """Join `rows` with one row of `facts` per key; facts.entries counts the key's rows, of `total` in all.

    Keys that hold at least one in COMMON of all rows are at most COMMON, so
    they are broadcast; the rows of any other key fit one task.
    """
    crowded = F.col("entries") * COMMON >= total
    top = F.broadcast(facts.where(crowded))
    rest = rows.join(top.select(key), key, "left_anti").join(facts.where(~crowded).hint("merge"), key)
    return rows.join(top, key).unionByName(rest)


def paired(pairs: DataFrame, values: DataFrame, room: int = 512) -> DataFrame:
    """(a, b, left, right): stored pairs with the `value` of both sets; a set named `a` in many pairs is dealt over several tasks."""
    facts = pairs.groupBy("a").agg(F.count("*").alias("entries")).withColumn("parts", F.ceil(F.col("entries") / room).cast("int"))
    left = values.select(F.col("set").alias("a"), F.col("value").alias("left")).join(facts.hint("merge"), "a")
    left = left.select("a", "left", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = attach(pairs, facts, "a", pairs.count()).select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"))
    right = dealt.hint("merge").join(values.select(F.col("set").alias("b"), F.col("value").alias("right")), "b")
    return right.join(left.hint("merge"), ["a", "part"]).select("a", "b", "left", "right")


def _share_enough(a: Column, b: Column) -> Column:
    """Whether two sets, given as size `n` and `first` shingles, have enough of these in common to be similar.

    Where the one whose first shingles end earlier has a shingle that is not
    among the other's, the other set lacks it, and it lacks only so many.
    """
    common = F.ceil((a["n"] + b["n"]) * NEAR / (NEAR + OF))
    least = lambda x: F.size(x["first"]) - x["n"] + common
    return F.size(F.array_intersect(a["first"], b["first"])) >= F.least(least(a), least(b))


def similar(pairs: DataFrame, starts: DataFrame, complete: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those of the distinct pairs (a, b) whose complete sets are similar.

    `starts` holds the first shingles of each set. `complete` builds the complete
    sets of a table of sets, which only pairs need that have enough first shingles in common.
    """
    spark = pairs.sparkSession
    firsts = starts.select("set", F.struct("n", "first").alias("value"))
    likely = stored(paired(stored(pairs, "pairs"), firsts).where(_share_enough(F.col("left"), F.col("right"))).select("a", "b"), "likely-pairs")
    path = save(complete(likely.select(F.explode(F.array("a", "b")).alias("set")).distinct()), "sets")
    common = arrow_column(lambda: _overlaps, "long")(F.struct("left", "right"))
    sizes = (F.octet_length("left") + F.octet_length("right")) / 8
    sized = paired(likely, spark.read.schema("set long, value binary").parquet(path)).select("a", "b", common.alias("common"), sizes.alias("sizes"))
    found = stored(sized.where(OF * F.col("common") >= NEAR * (F.col("sizes") - F.col("common"))).select("a", "b"), "similar")
    discard(spark, path)
    return found


def _may_match(a: Column, b: Column) -> Column:
    """Whether sets that meet in a list can be similar, from their sizes `n` and how many shingles each has before that one (`at`).

    The first shingle that two sets have in common has only shingles
    before it that the other set lacks.
    """
    spare = lambda x, y: OF * x["n"] - NEAR * y["n"]
    missed = lambda x, y: (NEAR + OF) * x["at"] <= spare(x, y)
    return (spare(a, b) >= 0) & (spare(b, a) >= 0) & missed(a, b) & missed(b, a)


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(h, set, n, at, entries, share) of every set's first shingles that another set has among its own.

    `at` counts the set's shingles before this one, `entries` the sets that meet
    here, and `share` is the part of its first shingles that a set has in lists.
    """
    tokens = sets.select("set", "n", F.size("first").alias("size"), F.posexplode("first").alias("at", "h"))
    met = stored(tokens.withColumn("entries", F.count("*").over(Window.partitionBy("h"))).where("entries > 1"), "shared-shingles")
    shares = met.groupBy("set").agg((F.count("*") / F.max("size")).alias("share"))
    return met.drop("size").join(shares.hint("merge"), "set")


def similar_links(lists: DataFrame, light: DataFrame, check: Callable[[DataFrame], DataFrame], limit: int, room: int = 4096) -> DataFrame:
    """Links that connect all similar sets; `lists` is stored and holds (h, set), `light` pairs of up to `limit` shingles; `check` keeps the similar ones of distinct pairs.

    `set` is a struct of share, id, n and at. First every set of a list is compared
    with the one that shares most of its shingles with others, which in a group of
    near copies is the text that they were made from. Sets that this connects need
    no comparison with each other, so a large group costs each a few comparisons.
    In lists where several groups are left, the sets outside the largest group are
    compared with all others.
    """
    total, a, b = lists.count(), F.col("a"), F.col("b")
    possible = ((a["n"] > limit) | (b["n"] > limit)) & _may_match(a, b)
    ids = lambda pairs: pairs.where(possible).select(a["id"].alias("a"), b["id"].alias("b")).distinct()
    first = lists.groupBy("h").agg(F.max("set").alias("a"), F.count("*").alias("entries")).where("entries > 1")
    near = check(ids(attach(lists.withColumnRenamed("set", "b"), first, "h", total).where(a["id"] != b["id"])).union(light))
    groups = components(near)
    placed = lists.join(groups, lists.set.id == groups.node, "left").select("h", "set", F.coalesce("root", "set.id").alias("root"))
    placed = stored(placed, "placed-lists")
    per_root = placed.groupBy("h", "root").agg(F.count("*").alias("size"))
    mixed = per_root.groupBy("h").agg(F.max(F.struct("size", "root")).alias("top"), F.count("*").alias("roots"), F.sum("size").alias("entries")).where("roots > 1")
    mixed = mixed.select("h", "entries", F.col("top.root").alias("top"), F.ceil(F.col("entries") / room).cast("int").alias("parts"))
    left = stored(attach(placed, mixed, "h", total), "mixed-lists")
    others = left.select("h", F.pmod(F.xxhash64("set.id"), F.col("parts")).cast("int").alias("part"), F.col("set").alias("b"), F.col("root").alias("other"))
    few = left.where("root != top").select("h", F.col("set").alias("a"), "root", "top", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    apart = (F.col("root") != F.col("other")) & ((F.col("other") == F.col("top")) | (a["id"] < b["id"]))
    return near.union(check(ids(few.join(others, ["h", "part"]).where(apart & possible))))


def jaccard_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, n_shingles and component_id of every row of `docs`.

    Rows are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; component_id is the smallest key that links
    reach. Null and empty texts have no shingle and are linked with nothing.
    Rows are told apart by number, so repeated keys only share a component if
    their texts do, and a null key names a component only if no other can.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    # Equal rows are interchangeable, so a row is found again by digests of its key and text.
    marks = [F.xxhash64("k", "t").alias("m1"), F.xxhash64("t", "k", F.lit(1)).alias("m2")]
    order = spark.sparkContext.broadcast(frequent_shingles(named))
    summary = arrow_column(lambda: by_slices(_summaries(*order.value)), "n long, d1 long, d2 long, first array<long>")
    summed = named.select("k", *marks, summary(F.col("t")).alias("s")).select("k", "m1", "m2", "s.*").withColumn("row", F.monotonically_increasing_id())
    path = save(summed, "first-shingles")
    heads = spark.read.schema(summed.schema).parquet(path)
    rows = stored(heads.drop("first"), "rows")
    sets = stored(rows.where("n > 0").groupBy("d1", "d2", "n").agg(F.min(F.struct("row", "m1", "m2")).alias("at"), F.min("k").alias("name")), "distinct-sets")
    different = heads.join(sets.select(F.col("at.row").alias("row")).hint("merge"), "row", "left_semi").select(F.col("row").alias("set"), "n", "first")
    size = F.col("n") - F.ceil(F.col("n") * NEAR / OF) + 1
    start = F.slice("first", F.lit(1), size.cast("int")).alias("first")
    shared = stored(shared_shingles(different.select("set", "n", start)), "lists")
    meeting = stored(different.join(shared.select("set").distinct().hint("merge"), "set", "left_semi"), "meeting-sets")
    # The first shingles are the largest table, and nothing below reads them.
    discard(spark, path)
    sizes = shared.where(F.col("n") <= MOST_ENUMERATED).groupBy("n").agg(F.countDistinct("set"), F.sum("entries")).collect()
    limit = boundary({r[0]: (r[1], r[2]) for r in sizes})
    lists = shared.where(F.col("n") * OF >= (limit + 1) * NEAR).select("h", F.struct("share", F.col("set").alias("id"), "n", "at").alias("set"))
    hashes = arrow_column(lambda: by_slices(lambda texts: pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())), "binary")

    def complete(some: DataFrame) -> DataFrame:
        wanted = some.join(sets.select(F.col("at.row").alias("set"), "at.m1", "at.m2").hint("merge"), "set")
        texts = named.select("t", *marks).join(wanted.hint("merge"), ["m1", "m2"]).dropDuplicates(["set"])
        return texts.select("set", hashes(F.col("t")).alias("value"))

    starts = meeting.select("set", "n", start)
    roots = components(similar_links(lists, light_links(meeting, limit), lambda pairs: similar(pairs, starts, complete), limit))
    rooted = sets.join(roots, sets["at.row"] == roots.node, "left").select("d1", "d2", "n", "name", F.coalesce("root", "at.row").alias("root"))
    names = rooted.groupBy("root").agg(F.min("name").alias("component_id"))
    placed = rooted.join(names, "root").select("d1", "d2", "n", "component_id")
    found = rows.where("n > 0").select("k", "d1", "d2", "n").join(placed, ["d1", "d2", "n"]).select("k", "n", "component_id")
    alone = rows.where("n = 0").select("k", "n", F.col("k").alias("component_id"))
    return found.union(alone).select(F.col("k").alias(key), F.col("n").alias("n_shingles"), "component_id")


def document_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and similarity group of every document."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
