"""Secrets in documents: known patterns, and random-looking strings told from ordinary identifiers.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. What they miss is judged by two character Markov models, one
of random strings and one of ordinary identifiers: a string whose log-likelihood
under the first exceeds that under the second by a margin is reported too. Models,
search and scores are Spark SQL expressions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, and the pattern's group and its least length that make a match a secret.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Shorter strings score too little to stand out, and dates with an hour have 13 characters. Numbers count from 20 digits on.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}|(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{14,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{5,}"
# Runs in order are as ordinary as identifiers, but rare in a sample of documents.
ORDERED = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"]
CODES = 128
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with all elements before it, by doubling steps: n log n work for n elements.

    Appending to an array in a loop would copy it each time, n * n work.
    """
    def double(acc: Column, k: Column) -> Column:
        far = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(acc, lambda x, i: F.when(i >= far, join(x, F.get(acc, i - far))).otherwise(x))

    return _let(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(v).cast("long"))) - 1), v, double))


def _spans(text: Column, found: Column, pattern: str, keep, order: int, kind: str) -> Column:
    """Positions of `found`, the matches of a pattern: the text between matches gives what lies before each.

    `keep` takes a match and tells whether to report it; a match that it refuses still takes up its text.
    """
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(found))
    ends = _running(F.zip_with(gaps, found, lambda gap, m: gap + F.length(m)), lambda a, b: a + b)
    kept = F.filter(F.arrays_zip(ends.alias("end"), found.alias("match")), lambda x: keep(x["match"]))
    span = lambda x: F.struct((x["end"] - F.length(x["match"])).alias("start"), F.lit(order).alias("kind_order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(F.transform(kept, span))


def _without_touching(spans: Column, last: int) -> Column:
    """Sorted spans without those of kind number `last` that overlap a span of another kind.

    The furthest end of other kinds before a span and their nearest start after it decide.
    """
    def choose(s: Column) -> Column:
        other = lambda x: x["kind_order"] < last
        reach = _running(F.transform(s, lambda x: F.when(other(x), x["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(_running(F.reverse(F.transform(s, lambda x: F.when(other(x), x["start"]).otherwise(2**31 - 1))), F.least))
        rows = F.arrays_zip(s.alias("span"), reach.alias("reach"), ahead.alias("ahead"))
        free = lambda x: other(x["span"]) | ((x["reach"] <= x["span"]["start"]) & (x["ahead"] >= x["span"]["end"]))
        return F.transform(F.filter(rows, free), lambda x: x["span"])

    return _let(spans, choose)


def labelled_strings(docs: DataFrame, text: str = "text", sample: int = 2000, seed: int = 11) -> DataFrame:
    """Training strings (value, random): seeded digests in usual encodings; ordered runs, and identifiers from about `sample` documents."""
    spark = docs.sparkSession
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    code = F.base64(F.unhex(digest))
    made = F.array(code, F.translate(code, "+/=", "-_"), F.upper(F.substring(code, 1, 20)), F.substring(digest, 1, 40))
    random = spark.range(4000).select(F.explode(made).alias("value"), F.lit(True).alias("random"))
    total = max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64(F.col(text), F.lit(seed)), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample / total))
    plain = F.coalesce(F.col(text), F.lit(""))
    for _, pattern, _, _ in KINDS:
        plain = F.regexp_replace(plain, pattern, " ")
    words = chosen.select(F.explode(F.regexp_extract_all(plain, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    ordered = spark.range(100).select(F.explode(F.array(*map(F.lit, ORDERED))).alias("value"), F.lit(False))
    return random.union(ordered).union(words.select("value", F.lit(False)))


def train(strings: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each character given the one before, random over ordinary, as a CODES x CODES table.

    `strings` has the columns value and random. Counting happens in Spark; only
    counts of ASCII character pairs come back.
    """
    chars = F.split("value", "")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("\x00")), chars).alias("a"), chars.alias("b"))
    seen = strings.select("random", F.explode(pairs).alias("p")).select("random", F.ascii("p.a").alias("a"), F.ascii("p.b").alias("b"))
    counts = {True: {}, False: {}}
    for r in seen.where(f"a < {CODES} and b between 1 and {CODES - 1}").groupBy("random", "a", "b").count().collect():
        counts[r["random"]][r["a"], r["b"]] = r["count"]
    table = []
    for a in range(CODES):
        totals = {kind: sum(counts[kind].get((a, b), 0) for b in range(CODES)) for kind in counts}
        log = lambda kind, b: math.log((counts[kind].get((a, b), 0) + smoothing) / (totals[kind] + smoothing * CODES))
        table += [round(log(True, b) - log(False, b), 4) for b in range(CODES)]
    return table


def likelihood_ratio(value: Column, table: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string, random over ordinary."""
    ratios = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    step = lambda acc, c: F.struct((acc["sum"] + F.get(ratios, acc["last"] * CODES + F.ascii(c))).alias("sum"), F.ascii(c).alias("last"))
    return F.aggregate(F.split(value, ""), start, step, lambda acc: acc["sum"])


def find_secrets(docs: DataFrame, table: list[float], text: str = "text", margin: float = 15.0, into: str = "secrets") -> DataFrame:
    """`docs` with an array column of spans (start, kind_order, end, kind) in code points, by start and then kind.

    Kinds are assign, access, hex and random; random strings that touch another
    secret are not reported again. Null and empty texts have none, repeated rows
    have the same, and an empty table gives no rows. An input column named like
    `into` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != into]
    plain = F.coalesce(F.col(text), F.lit(""))
    patterns = [*KINDS, ("random", CANDIDATE, 0, 0)]

    def all_spans(found: Column) -> Column:
        spans = []
        for order, (kind, pattern, group, least) in enumerate(patterns):
            keep = lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n
            if kind == "random":
                keep = lambda m: likelihood_ratio(m, table) > margin
            spans.append(_spans(plain, found[kind], pattern, keep, order, kind))
        return _without_touching(F.array_sort(F.concat(*spans)), len(KINDS))

    matches = F.struct(*[F.regexp_extract_all(plain, F.lit(p), F.lit(0)).alias(k) for k, p, _, _ in patterns])
    return docs.select(*columns, _let(matches, all_spans).alias(into))


def redact(text: Column, spans: Column, mark: str = "<secret>", block: int = 64) -> Column:
    """Text with each stretch of overlapping sorted spans replaced by a mark.

    The text is cut from blocks of characters, as finding a place in a long text means counting from its start.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))

    def cut(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        near = F.array_join(F.slice(parts, first + 1, F.floor(end / block).cast("int") - first + 1), "")
        return near.substr((start - first * block + 1).cast("int"), end - start)

    def clean(x: Column) -> Column:
        # Where the text that a span leaves begins: the furthest end of all spans up to it.
        reach = _running(F.transform(x["spans"], lambda s: s["end"]), F.greatest)
        before = F.concat(F.array(F.lit(0)), reach)
        stops = F.concat(F.transform(x["spans"], lambda s: s["start"]), F.array(F.length(text)))
        pieces = F.filter(F.arrays_zip(before.alias("start"), stops.alias("end")), lambda p: p["end"] >= p["start"])
        return F.array_join(F.transform(pieces, lambda p: cut(x["blocks"], p["start"], p["end"])), mark)

    return F.when(F.size(spans) > 0, _let(F.struct(blocks.alias("blocks"), spans.alias("spans")), clean)).otherwise(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three known kinds, a digest of their spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs))).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k, _, _, _ in KINDS], F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans")
    )
