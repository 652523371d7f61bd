"""A hidden Markov language model over words, trained and applied to a whole corpus.

Latent states emit word classes. Frequent words are classes of their own; other
words share a class with words of the same ending, and a word's share within its
class follows its count in the corpus. The model therefore covers any vocabulary,
while its tables stay small enough for every worker.

Training is Baum-Welch: each task runs the scaled forward and backward recursions
over its texts and returns expected counts, which Spark adds up. Counts of rare words
never leave the cluster: texts meet them in a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import arrow_column, fold, split_words, stored

END = b""
ENDINGS = 4096
# A word is common when it makes up at least one in COMMON of all tokens, so there are at most COMMON such words.
COMMON = 1 << 20
OWN_CLASS = 1 << 13
ENCODED = "n_tokens long, known long, base double, within double, classes binary, rare array<binary>"


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all rows, the end token included; each batch is counted before words are exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = split_words(batch.column(0))[0].value_counts()
            words = pa.concat_arrays([found.field("values").cast(pa.binary()), pa.array([END], pa.binary())])
            yield pa.RecordBatch.from_arrays([words, pa.concat_arrays([found.field("counts"), pa.array([len(batch)], pa.int64())])], ["word", "n"])

    parts = docs.select(F.col(text)).mapInArrow(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Common words by rank with their counts, and the size of each class of other words."""

    total: int
    distinct: int
    words: list[bytes]
    counts: np.ndarray
    own: int
    endings: np.ndarray

    @property
    def classes(self) -> int:
        return self.own + ENDINGS


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarise a stored count table; at most COMMON words and ENDINGS class sizes come to the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("n") * COMMON >= total) & (F.col("word") != F.lit(END)))
    ends = counts.where(F.col("word") == F.lit(END)).first()
    rows = sorted(((-r["n"], bytes(r["word"])) for r in common.toLocalIterator()))
    words = [END, *[w for _, w in rows]]
    sizes = np.array([ends["n"] if ends else 0, *[-n for n, _ in rows]], np.int64)
    own = 1 + int((sizes[1:] * OWN_CLASS >= total).sum())
    other = counts.where((F.col("n") * OWN_CLASS < total) & (F.col("word") != F.lit(END)))
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS
    endings = np.ones((ENDINGS, 2))
    endings[:, 0] = 0
    for r in other.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        endings[r["e"]] = r["n"], r["v"] + 1
    return Vocabulary(total, distinct, words, sizes, own, endings)


def _encoder(vocab: Vocabulary):
    """Texts to class sequences, with log10 sums over common words and the list of the others."""
    rank = {w: i for i, w in enumerate(vocab.words)}
    ending = lambda w: vocab.own + zlib.crc32(w[-3:]) % ENDINGS
    classes = np.array([i if i < vocab.own else ending(w) for i, w in enumerate(vocab.words)])
    logs = np.log10(vocab.counts + 1.0)
    inner = np.where(np.arange(len(logs)) < vocab.own, 0.0, logs)
    share = np.concatenate([np.zeros(vocab.own), np.log10(vocab.endings.sum(1))])

    def encode(texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts)
        coded = words.cast(pa.binary()).dictionary_encode()
        at, own = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ranks = np.array([rank.get(w, -1) for w in own], np.int64)
        common = ranks >= 0
        kind = np.array([classes[r] if r >= 0 else ending(w) for r, w in zip(ranks, own)], np.int64)
        # What each distinct word adds to a text's sums, then one running total per sum.
        add = lambda values: np.concatenate([[0], np.cumsum(values[at])])[bounds]
        per_text = lambda values, end: np.diff(add(values)) + end
        rare, n = ~common[at], len(texts)
        sequence = np.zeros(len(at) + n, np.uint16)
        sequence[np.arange(len(at)) + np.repeat(np.arange(n), np.diff(bounds))] = kind[at]
        offsets = (bounds + np.arange(n + 1)).astype(np.int32) * 2
        held = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(sequence)])
        starts = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(bounds) + 1),
                pa.array(per_text(common.astype(np.int64), int(vocab.counts[0] > 0))),
                pa.array(per_text(np.where(common, logs[ranks], 0.0), logs[0])),
                pa.array(per_text(np.where(common, inner[ranks], 0.0) - share[kind], 0.0)),
                held,
                pa.ListArray.from_arrays(pa.array(starts), words.cast(pa.binary()).filter(pa.array(rare))),
            ],
            ["n_tokens", "known", "base", "within", "classes", "rare"],
        )

    return encode


@dataclass
class Chain:
    """Start, transition and emission probabilities; emissions are held as classes x states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def seeded(classes: np.ndarray, states: int, seed: int = 3, spread: float = 1.0) -> Chain:
        """States that stay likely and whose emissions scatter around the class frequencies."""
        emit = (classes[:, None] + 1e-9) * np.exp(spread * np.random.default_rng(seed).standard_normal((len(classes), states)))
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return Chain(np.full(states, 1 / states), move, emit / emit.sum(0))


def _groups(sequences: list[np.ndarray], room: int, lanes: int = 1 << 20) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side, longest first: their numbers, a step-by-sequence table, and how many reach each step."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    while order:
        longest = len(sequences[order[0]])
        size = min(lanes, max(1, room // longest))
        part, order = order[:size], order[size:]
        lengths = np.array([len(sequences[i]) for i in part])
        table = np.zeros((longest, len(part)), np.uint16)
        for k, i in enumerate(part):
            table[: lengths[k], k] = sequences[i]
        yield part, table, np.searchsorted(-lengths, -np.arange(longest), side="left")


def log_likelihood(chain: Chain, sequences: list[np.ndarray], room: int = 1 << 21) -> np.ndarray:
    """Natural log-likelihood of each whole sequence, by the scaled forward recursion."""
    out, ones = np.zeros(len(sequences)), np.ones(len(chain.start))
    for part, table, alive in _groups(sequences, room):
        total = np.zeros(len(part))
        ahead = np.broadcast_to(chain.start, (len(part), len(chain.start)))
        for step, n in zip(table, alive):
            state = ahead[:n] * chain.emit.take(step[:n], 0)
            scale = state @ ones
            total[:n] += np.log(scale)
            ahead = (state / scale[:, None]) @ chain.move
        out[part] = total
    return out


def expected_counts(
    chain: Chain, sequences: list[np.ndarray], room: int = 1 << 24, lanes: int = 2048, block: int = 128
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of whole sequences (forward and backward recursion).

    The forward state is kept at the start of every `block` steps only; each
    block is computed anew on the way back, so memory does not grow with the
    states of a long sequence.
    """
    k = len(chain.start)
    ones = np.ones(k)
    starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros(chain.emit.shape)

    def forward(last: np.ndarray | None, table: np.ndarray, alive: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """State after each step, and the emissions over the same scale."""
        for step, n in zip(table, alive):
            emit = chain.emit.take(step[:n], 0)
            state = (chain.start if last is None else last[:n] @ chain.move) * emit
            scale = (state @ ones)[:, None]
            last = state / scale
            yield last, emit / scale

    for part, table, alive in _groups(sequences, room, lanes):
        blocks = [slice(t, t + block) for t in range(0, len(alive), block)]
        marks: list[np.ndarray | None] = [None]
        for b in blocks[:-1]:
            for last, _ in forward(marks[-1], table[b], alive[b]):
                pass
            marks.append(last)
        behind = np.ones((len(part), k))
        for b, mark in zip(reversed(blocks), reversed(marks)):
            states, scaled = zip(*forward(mark, table[b], alive[b]))
            before, seen = [mark, *states[:-1]], [None] * len(states)
            for t in range(len(states) - 1, -1, -1):
                n = len(states[t])
                seen[t] = states[t] * behind[:n]
                if before[t] is not None:
                    back = scaled[t] * behind[:n]
                    moves += before[t][:n].T @ back
                    behind[:n] = back @ chain.move.T
            gamma = np.concatenate(seen)
            at = np.concatenate([step[:n] for step, n in zip(table[b], alive[b])])
            for s in range(k):
                emits[:, s] += np.bincount(at, gamma[:, s], len(emits))
        starts += seen[0].sum(0)
    return starts, moves * chain.move, emits


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint16) for v in column.to_pylist()]


def baum_welch(encoded: DataFrame, chain: Chain, rounds: int = 3, prior: float = 1.0) -> Chain:
    """Re-estimate a chain from all rows of `encoded` (column classes).

    Expected counts of whole texts leave each task once and are added up by Spark.
    """
    k, sc = len(chain.start), encoded.sparkSession.sparkContext
    names = [f"s{i}" for i in range(k)]
    spread = chain.emit.mean(1)[:, None]
    for _ in range(rounds):
        shared = sc.broadcast(chain)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                found = expected_counts(shared.value, _sequences(batch.column(0)))
                sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
            if sums is not None:
                table = np.vstack([sums[0][None], sums[1], sums[2]])
                rows = np.flatnonzero(table.sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), *[pa.array(table[rows, i]) for i in range(k)]], ["row", *names])

        schema = "row long, " + ", ".join(f"{n} double" for n in names)
        sums = encoded.select("classes").mapInArrow(expect, schema).groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
        table = np.zeros((1 + k + len(chain.emit), k))
        for r in sums.collect():
            table[r["row"]] = r[1:]
        start, move, emit = table[0] + prior, table[1 : k + 1] + prior, table[k + 1 :] + prior * len(chain.emit) * spread
        chain = Chain(start / start.sum(), move / move.sum(1)[:, None], emit / emit.sum(0))
        shared.unpersist()
    return chain


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = 8, rounds: int = 3) -> DataFrame:
    """Train on the rows that `held_out` leaves and score every row's whole text.

    Returns key, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts)
    and score (the same under the hidden Markov model). Null and empty texts
    are a lone end token. With nothing to learn from, all words are unseen.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), held_out.alias("held_out"))
    counts = stored(word_counts(rows.where(~F.col("held_out")), "t"), "word-counts")
    vocab = vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocab)
    encode = arrow_column(lambda: _encoder(shared.value), ENCODED)
    encoded = rows.select("k", "held_out", encode(F.col("t")).alias("e")).select("k", "held_out", "e.*")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    frequency = np.concatenate([vocab.counts[: vocab.own], vocab.endings.sum(1)]) / max(vocab.total + vocab.distinct, 1)
    chain = baum_welch(encoded.where(~F.col("held_out")), Chain.seeded(frequency, states), rounds)
    model = spark.sparkContext.broadcast(chain)
    make = lambda: lambda values: log_likelihood(model.value, [np.frombuffer(v, np.uint16) for v in values]).tolist()
    scored = encoded.select("row", "k", "held_out", "n_tokens", "known", "base", "within", arrow_column(make, "double", pa.float64())(F.col("classes")).alias("chain"))
    words = encoded.select("row", F.explode("rare").alias("word"))
    rare = counts.where(F.col("n") * COMMON < vocab.total)
    sums = words.join(rare, "word").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("more"))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    base = F.col("base") + logs - F.col("n_tokens") * F.log10(F.lit(float(vocab.total + vocab.distinct + 1)))
    return scored.join(sums, "row", "left").select(
        F.col("k").alias(key), "held_out", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(vocab.total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("chain") / float(np.log(10)) + F.col("within") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, fold("doc_id", 7) == 2)
