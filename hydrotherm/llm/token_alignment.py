"""Tokens of two tokenizers over the same text, aligned by the bytes they cover.

Tokenizer A works on bytes, tokenizer B on word pieces. Where a token of each ends at the
same byte, the text is cut; tokens between two cuts form a group and are linked with each
other. How many documents link a pair of ids shows which B token usually stands for an A
token, and so how regular each document's alignment is.

All documents of a batch are merged in lockstep: one vector holds each document's
position in A, one its position in B, and every step moves whichever token ends first.
Long documents are dealt over several lanes, which start where both tokenizers cut.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import arrow_column, by_slices, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder cannot split white space this long.
LONG_SPACE = re.compile(r"\s{5000}")
LANE = 1024
# A pair is common when it makes up at least one in COMMON of all, so there are at most COMMON such pairs.
COMMON = 1 << 18
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and number the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Tokenizer A: byte-level pairs; special tokens in a text are ordinary text."""

    def __init__(self, file: str):
        content, decode = json.loads(file), byte_of_character()
        special = {t["content"] for t in content["added_tokens"]}
        ids = {bytes(decode[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.file = file

    @cached_property
    def slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        return self.slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.fast.encode_ordinary(text)


class PieceEncoder:
    """Tokenizer B: word pieces, which start with a space of their own."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        names = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def lane_starts(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, lane: int) -> np.ndarray:
    """Tokens of A that begin a lane: each text's first, and about every `lane` tokens the next one after a common end."""
    lengths = np.diff(np.append(starts, len(ends_a)))
    extra = np.repeat(starts, lengths // lane) + lane * (np.arange((lengths // lane).sum()) - np.repeat(np.cumsum(lengths // lane) - lengths // lane, lengths // lane) + 1)
    found, extra = [starts], extra[extra < len(ends_a)]
    while len(extra):
        common = ends_b[np.searchsorted(ends_b, ends_a[extra - 1])] == ends_a[extra - 1]
        found.append(extra[common])
        extra = extra[~common] + 1
    every = np.unique(np.concatenate(found))
    return every[every < len(ends_a)]


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, lane: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Last token of A and of B in each group, in order.

    `ends_a` and `ends_b` hold where tokens end, counted through all texts;
    both cover the same bytes. `starts` has each text's first token of A.
    """
    a = lane_starts(ends_a, ends_b, starts, lane)
    stop = np.append(a[1:], len(ends_a))
    b = np.where(a > 0, np.searchsorted(ends_b, ends_a[a - 1]) + 1, 0) if len(a) else a
    cuts_a, cuts_b = [a[:0]], [a[:0]]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        open_lanes = a < stop
        if not open_lanes.all():
            a, b, stop = a[open_lanes], b[open_lanes], stop[open_lanes]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and where each list begins and the last ends."""
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return np.fromiter((i for x in lists for i in x), np.int32, bounds[-1]), bounds


@lru_cache(maxsize=1)
def _aligner(files: tuple[str, bytes]):
    """The aligning function for two tokenizer files, built once in each worker."""
    one, two = ByteEncoder(files[0]), PieceEncoder(files[1])
    bytes_a, bytes_b = pa.array(one.bytes, pa.large_binary()), pa.array(two.bytes, pa.large_binary())
    # Every id as it is written in a group: before a further token, and as the last of its side.
    written = lambda n, last: [f"{i}," for i in range(n)] + [f"{i}{last}" for i in range(n)]
    spelled = pa.array([s.encode() for s in written(len(one.bytes), "|") + written(len(two.bytes), ";")], pa.large_binary())
    span = len(two.bytes)

    def encoded(texts: list, encoder, table: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, memoryview]:
        ids, bounds = _flat([encoder(t) for t in texts])
        taken = table.take(pa.array(ids))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        return ids, bounds, offsets, memoryview(taken.buffers()[2] or b"").cast("B")

    def align(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        used = [i for i, t in enumerate(texts) if t]
        while True:
            # Texts whose bytes a tokenizer changes are left out; the others are encoded anew only if there are any.
            plain = [f" {texts[i]}" for i in used]
            a, at_a, off_a, data_a = encoded(plain, one.encode, bytes_a)
            b, at_b, off_b, data_b = encoded([texts[i] for i in used], two.encode, bytes_b)
            raw = [t.encode() for t in plain]
            same = [data_a[off_a[at_a[k]] : off_a[at_a[k + 1]]] == r and data_b[off_b[at_b[k]] : off_b[at_b[k + 1]]] == r for k, r in enumerate(raw)]
            if all(same):
                break
            used = [i for i, s in zip(used, same) if s]
        last_a, last_b = lockstep(off_a[1:] - off_a[0], off_b[1:] - off_b[0], at_a[:-1])
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group_text = np.searchsorted(at_a, last_a, side="right") - 1
        # Links: every A token of a group with every B token of it.
        links = n_a * n_b
        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        wide = np.repeat(n_b, links)
        code = a[np.repeat(last_a - n_a + 1, links) + within // wide].astype(np.int64) * span + b[np.repeat(last_b - n_b + 1, links) + within % wide]
        owner = np.repeat(group_text, links)
        order = np.lexsort((code, owner))
        owner, code = owner[order], code[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(code) != 0)])) if len(code) else np.zeros(0, np.int64)
        times = np.diff(np.append(new, len(code)))
        pairs = code[new]
        # Groups as text: A tokens, then B tokens, each in its place.
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        name = np.zeros(len(a) + len(b), np.int64)
        name[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a + ends_a * len(one.bytes)
        name[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b + ends_b * span + 2 * len(one.bytes)
        text = spelled.take(pa.array(name))
        letters, at = memoryview(text.buffers()[2] or b""), np.frombuffer(text.buffers()[1], np.int64) if len(name) else np.zeros(1, np.int64)
        begin = at[at_a + at_b]
        n, rows = len(texts), np.array(used, np.int64)
        full = lambda values: pa.array(np.bincount(rows, values, n).astype(np.int64) if len(rows) else np.zeros(n, np.int64))
        digests = [""] * n
        for i, x, y in zip(used, begin, begin[1:]):
            digests[i] = hashlib.sha256(letters[x : y - 1]).hexdigest()
        counts = np.zeros(n, np.int64)
        counts[rows] = np.bincount(owner[new], minlength=len(rows)) if len(rows) else 0
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        held = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
        per_text = lambda weights: np.bincount(group_text, weights, len(rows)) if len(rows) else np.zeros(0)
        return pa.StructArray.from_arrays(
            [
                full(np.diff(at_a)), full(np.diff(at_b)), full(per_text(None)), full(per_text(links)), pa.array(digests, pa.string()),
                held(pairs // span), held(pairs % span), held(times),
            ],
            ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"],
        )

    return by_slices(align, 2 << 20)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how many rows link a pair of ids, and whether no other pair with its A id is linked by more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (0, 1))
            codes, n = np.unique((a << 32) | b, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array((codes & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], ["a", "b", "n"])

    counts = stored(aligned.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")
    # One row per id of the vocabulary.
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    return stored(counts.join(F.broadcast(top), "a").select("a", "b", "n", (F.col("n") == F.col("top")).alias("best")), "best-pairs")


def _scorer(common: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Sums over a document's common pairs, and its other pairs."""
    codes, counts, best = common

    def score(column: pa.Array) -> pa.Array:
        lists = [column.field(i) for i in range(3)]
        a, b, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        bounds = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
        code = (a << 32) | b
        at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
        known = codes[at] == code if len(codes) else np.zeros(len(code), bool)
        add = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))
        pick = lambda values: np.where(known, values[at], 0) if len(codes) else np.zeros(len(code), np.int64)
        rare = pa.StructArray.from_arrays([pa.array(x[~known].astype(np.int32)) for x in (a, b, times)], ["a", "b", "times"])
        offsets = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
        return pa.StructArray.from_arrays([add(pick(best) * times), add(pick(counts) * times), pa.ListArray.from_arrays(pa.array(offsets), rare)], ["n_best", "count_sum", "rare"])

    return score


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token, group and link counts of every row of `docs`, with the number of its links that are the usual ones.

    n_best counts links whose pair of ids is linked in as many rows as any pair
    with that A id; count_sum adds up those numbers over all links. Null and
    empty texts, and texts whose bytes a tokenizer would change, have no tokens.
    Repeated rows each count. An empty table gives no rows.
    """
    with open(bytes_path, encoding="utf-8") as one, open(pieces_path, "rb") as two:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))
    aligned = docs.select(F.col(key).alias("k"), arrow_column(lambda: _aligner(files.value), ALIGNED)(F.col(text)).alias("t")).select("k", "t.*")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") * COMMON >= total).toPandas()
    codes = (common["a"].to_numpy(np.int64) << 32) | common["b"].to_numpy(np.int64)
    order = np.argsort(codes)
    shared = docs.sparkSession.sparkContext.broadcast((codes[order], common["n"].to_numpy(np.int64)[order], common["best"].to_numpy(np.int64)[order]))
    score = arrow_column(lambda: _scorer(shared.value), "n_best long, count_sum long, rare array<struct<a:int,b:int,times:int>>")
    counted = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    scored = stored(aligned.select("row", "k", *counted, score(F.struct("a", "b", "times")).alias("s")).select("row", "k", *counted, "s.*"), "scored")
    links = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    others = links.join(counts.where(F.col("n") * COMMON < total), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("n") * F.col("times")).alias("more")
    )
    both = scored.drop("rare").join(others, "row", "left")
    return both.select(
        F.col("k").alias(key), *counted[:4], (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of every document; `tokenizers` is the folder of public vocabularies (default: TOKENIZER_DIR)."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return align_tokens(docs, os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
