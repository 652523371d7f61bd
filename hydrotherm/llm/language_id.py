"""Language identification with a string kernel.

Two texts are alike when they share many character n-grams: the blended-spectrum
presence kernel counts the distinct n-grams (one to four characters, hashed to a
fixed table) that both contain, divided by the root of the product of their own
counts. The kernel is approximated from a few landmark texts (Nystrom), and one
ridge regression per language separates it from the rest.

The kernel against all landmarks, the Nystrom map and the regression weights are
all linear in a text's presence vector, so they fold into one matrix; a batch of
texts is scored with one matrix product.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import arrow_column, fold

UNDETERMINED = "und"
HASH_BITS = 20
MAX_ORDER = 4
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def spectrum(text: str) -> np.ndarray:
    """Table positions of a text's n-grams, with repeats; case is ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    keys, found = codes + np.uint64(1), []
    for order in range(1, MAX_ORDER + 1):
        if order > 1:
            keys = keys[:-1] * np.uint64(0x100000001B3) + codes[order - 1 :] + np.uint64(1)
        if not len(keys):
            break
        found.append((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


@dataclass
class KernelModel:
    """One-versus-rest weights over the n-grams that the landmarks contain."""

    languages: list[str]
    features: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray


def pack(text: str) -> bytes:
    """The set of a text's n-grams as a compressed bitmap: at most some 128 KB, however long the text."""
    present = np.zeros(1 << HASH_BITS, np.uint8)
    present[spectrum(text)] = 1
    return zlib.compress(np.packbits(present).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Table positions in a packed set, in order."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)))


def fit(grams: list[np.ndarray], languages: list[str], landmarks: int = 128, ridge: float = 1e-2) -> KernelModel:
    """Fit the classifier on the distinct n-grams of labelled texts; landmarks are spread over the languages."""
    names = sorted(set(languages))
    if not names:
        return KernelModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0))
    by_name = [[i for i, x in enumerate(languages) if x == n] for n in names]
    chosen = [i for own in by_name for i in own[: max(1, landmarks // len(names))] if len(grams[i])]
    features = np.unique(np.concatenate([grams[i] for i in chosen])) if chosen else np.zeros(0, np.int64)
    marks = np.zeros((len(features), len(chosen)), np.float32)
    for column, i in enumerate(chosen):
        marks[np.searchsorted(features, grams[i]), column] = 1 / np.sqrt(len(grams[i]))
    kernel = np.zeros((len(grams), len(chosen)))
    for row, g in enumerate(grams):
        at = np.searchsorted(features, g)
        at = at[(at < len(features)) & (features[np.minimum(at, len(features) - 1)] == g)] if len(features) else at[:0]
        kernel[row] = marks[at].sum(0) / np.sqrt(max(1, len(g)))
    values, vectors = np.linalg.eigh(kernel[chosen])
    keep = values > 1e-8 * max(values.max(initial=0), 1e-12)
    nystrom = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ nystrom
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    centre, mean = mapped.mean(0), target.mean(0)
    x = mapped - centre
    solved = np.linalg.solve(x.T @ x + ridge * len(grams) / max(1, len(chosen)) * np.eye(x.shape[1]), x.T @ (target - mean))
    return KernelModel(names, features, (marks @ (nystrom @ solved)).astype(np.float32), mean - centre @ solved)


def _scorer(model: KernelModel, batch: int = 64):
    seen = np.zeros(1 << HASH_BITS, np.uint8)

    def score(texts: list) -> list:
        out = [{"lang_pred": UNDETERMINED, "score": 0.0} for _ in texts]
        rows = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
        for start in range(0, len(rows), batch):
            part = rows[start : start + batch]
            present = np.zeros((len(part), len(model.features)), np.float32)
            sizes = np.zeros(len(part))
            for k, i in enumerate(part):
                grams = spectrum(texts[i])
                seen[grams] = 1
                sizes[k] = np.count_nonzero(seen)
                present[k] = seen[model.features]
                seen[grams] = 0
            values = present @ model.weights / np.sqrt(sizes)[:, None] + model.intercept
            best = values.argmax(1)
            for k, i in enumerate(part):
                out[i] = {"lang_pred": model.languages[best[k]], "score": float(np.clip((values[k, best[k]] + 1) / 2, 0, 1))}
        return out

    return score


def labelled_sample(docs: DataFrame, label: str, text: str, key: str, per_label: int, seed: int = 7) -> DataFrame:
    """At most `per_label` rows of each label, chosen by a hash of the key, so that reruns choose the same rows.

    Rows without a key are drawn by their text.
    """
    known = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(label).alias("l")).where("t is not null and l is not null")
    # One count per label: the model holds weights for each of them anyway.
    counts = known.groupBy("l").count().collect()
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r["l"], 1.5 * per_label / r["count"])]) if counts else F.lit(None).cast("map<string,double>")
    drawn = F.when(F.col("k").isNull(), F.xxhash64("t", F.lit(seed))).otherwise(F.xxhash64("k", F.lit(seed)))
    draw = F.pmod(drawn, F.lit(1 << 30)) / (1 << 30)
    thinned = known.withColumn("u", draw).where(F.col("u") < F.element_at(rates, F.col("l")))
    first = Window.partitionBy("l").orderBy("u", "k", "t")
    return thinned.withColumn("r", F.row_number().over(first)).where(F.col("r") <= per_label).select("k", "t", "l")


def train(docs: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", per_label: int = 300) -> KernelModel:
    """Fit on a bounded sample of labelled rows: the n-grams of at most `per_label` whole texts of each language."""
    packed = arrow_column(lambda: lambda texts: [pack(t) for t in texts], "binary", pa.binary())
    sample = labelled_sample(docs, label, text, key, per_label).select("l", F.col("k").cast("string").alias("k"), packed(F.col("t")).alias("grams"))
    rows = sorted(sample.collect(), key=lambda r: (r["l"], r["k"] or "", r["grams"]))
    return fit([unpack(r["grams"]) for r in rows], [r["l"] for r in rows])


def language_of(spark: SparkSession, model: KernelModel, text: Column) -> Column:
    """Struct column (lang_pred, score) of a text column. Null texts and texts without a letter are `und` with score 0."""
    shared = spark.sparkContext.broadcast(model)
    return arrow_column(lambda: _scorer(shared.value), "lang_pred string, score double", RESULT)(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (the document was kept out of training), lang_pred
    and score. An empty table gives no rows; repeated rows are scored alike.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("r"))
    return scored.select("doc_id", "held_out", "r.lang_pred", "r.score")
