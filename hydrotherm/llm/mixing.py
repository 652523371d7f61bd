"""Mix sources to target weights: whole documents whose lengths add up to each source's budget.

A budget above the source's own size takes every document once or more, and the
rest of it is a subset-sum problem: documents are counted by exact length, most of
the budget is filled in proportion to those counts, and a bounded-knapsack dynamic
program over the lengths left finds documents for the remainder. Which documents
of a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import WORD, stored

WEIGHTS = (5, 2, 1)
MOST = 3


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> dict[str | None, float]:
    """Words to take from each source, by its weight, but at most `most` times its size.

    Sources by code point, null last, get the weights in turn. What a source
    cannot take goes to the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    while True:
        open_ = [s for s in names if s not in target]
        rest = sum(sizes.values()) - sum(target.values())
        total = sum(weight[s] for s in open_)
        share = {s: rest * weight[s] / total for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return target | share
        target |= {s: float(most * sizes[s]) for s in above}


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int = 1 << 16) -> np.ndarray:
    """How many documents of each length to take so that their words add up to `budget` or just below it.

    The proportional part leaves at most one document per length open; longest
    lengths first then bring the remainder to `exact` words or less, which the
    dynamic program fills as closely as the documents left allow.
    """
    order = np.argsort(-lengths, kind="stable")
    size, total = lengths[order].astype(np.int64), int((lengths * counts).sum())
    have = counts[order].astype(np.int64)
    take = np.array([int(c) * budget // total for c in have], np.int64) if total else np.zeros_like(have)
    left = budget - int((take * size).sum())
    for i in range(len(size)):
        if size[i] and left > exact:
            more = min(int(have[i] - take[i]), (left - exact) // int(size[i]) + 1, left // int(size[i]))
            take[i] += more
            left -= more * int(size[i])
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    via = np.full((left + 1, 2), -1, np.int64)
    for i in range(len(size) - 1, -1, -1) if left <= exact else ():
        spare, step = int(have[i] - take[i]), 1
        if not size[i] or size[i] > left:
            continue
        while spare and not reached[left]:
            some = min(step, spare)
            jump = some * int(size[i])
            if jump > left:
                some = left // int(size[i])
                jump = some * int(size[i])
            if not some:
                break
            new = np.flatnonzero(reached[: left + 1 - jump] & ~reached[jump:]) + jump
            via[new] = i, some
            reached[new] = True
            spare, step = spare - some, step * 2
        if reached[left]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, some = via[at]
        take[i] += some
        at -= int(some * size[i])
    out = np.zeros_like(take)
    out[order] = take
    return out


def _plan_source(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of every document and extra documents per length, for one source's length counts."""
    lengths, counts = group["size"].to_numpy(), group["n"].to_numpy()
    total, target = int((lengths * counts).sum()), int(round(group["target"].iloc[0]))
    whole = target // total if total else 0
    extra = fill_budget(lengths, counts, target - whole * total) if total else np.zeros(len(group), np.int64)
    return group[["source", "size"]].assign(source_size=total, target=group["target"], whole=whole, extra=extra)


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", seed: int = 5, buckets: int = 1 << 12, row: str | None = None) -> DataFrame:
    """(key, size, source, source_size, target, taken) for every row of `docs`.

    size counts words (null text: 0) and taken the words that the mix takes of
    the document, repeats counted. Documents of one length and source are
    chosen in hash order: whole hash buckets first, then single documents of
    one bucket, so that a length shared by very many documents is never sorted
    in one task. Documents without words are never taken. `row` names a column
    that tells rows apart whose keys are equal or null, and is returned too.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.col(key), F.lit(seed))
    if row:
        draw = F.when(F.col(key).isNull(), F.xxhash64(F.col(text), F.lit(seed))).otherwise(draw)
    own = [row] if row else []
    rows = stored(docs.select(F.col(key).alias("k"), F.col(source).alias("source"), size.alias("size"), draw.alias("h"), *own), "sizes")
    rows = rows.withColumn("b", F.pmod("h", F.lit(buckets)))
    cells = stored(rows.groupBy("source", "size", "b").agg(F.count("*").alias("n")), "length-counts")
    counts = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    # One row per source: as many as the weights are handed out to.
    sizes = {r["source"]: int(r["s"]) for r in counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("s")).collect()}
    aims = source_targets(sizes) if sizes else {}
    spark = docs.sparkSession
    aims = spark.createDataFrame([(s, t) for s, t in aims.items()], "s string, target double")
    same = lambda a, b, *on: F.expr(" and ".join(f"{a}.{x} <=> {b}.{y}" for x, y in on))
    aimed = counts.alias("c").join(aims.alias("t"), same("c", "t", ("source", "s"))).select("source", "size", "n", "target")
    plan = aimed.groupBy("source").applyInPandas(
        _plan_source, "source string, size long, source_size long, target double, whole long, extra long"
    )
    before = Window.partitionBy("source", "size").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    cells = cells.alias("c").join(plan.alias("p"), same("c", "p", ("source", "source"), ("size", "size")))
    cells = stored(cells.select("c.source", "c.size", "b", "n", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("room")), "plan")
    joined = rows.alias("r").join(cells.alias("c"), same("r", "c", ("source", "source"), ("size", "size"), ("b", "b")))
    joined = joined.select("k", "r.size", "r.source", "source_size", "target", "whole", "room", "n", "h", "r.b", *own)
    cut = (F.col("room") > 0) & (F.col("room") < F.col("n"))
    even = joined.where(~cut).withColumn("more", F.when(F.col("room") > 0, 1).otherwise(0))
    rank = F.row_number().over(Window.partitionBy("source", "size", "b").orderBy("h", "k", *own))
    split = joined.where(cut).withColumn("more", F.when(rank <= F.col("room"), 1).otherwise(0))
    taken = ((F.col("whole") + F.col("more")) * F.col("size")).alias("taken")
    return even.union(split).select(F.col("k").alias(key), "size", "source", "source_size", "target", taken, *own)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).drop("source")
