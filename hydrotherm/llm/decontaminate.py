"""Benchmark passages in training documents, found by multi-pattern search.

Every benchmark text is cut into windows of 13 consecutive words; a document word
inside any occurrence of a window is a hit. The search follows Wu and Manber, with
words as symbols: a shift table tells from the last words of a position how far
the search may skip, so most positions are never looked at; where no skip is
possible, a hash of the words that end there selects the windows to compare in full.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import arrow_column, stored

WINDOW = 13
# ASCII letters and digits and all bytes of other characters make words; the rest separates them.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
FOUND_SCHEMA = "n_words long, n_hit long, spans array<long>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    return (text or b"").translate(_FOLDED).split()


def join_ranges(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Start, end, start, end, ... of the given ranges, as one where they overlap or touch."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return np.column_stack([starts[np.r_[0, new]], reach[np.r_[new - 1, len(reach) - 1]]]).ravel().tolist()


_NONE = np.empty((2, 0), np.int64)


class ShiftSearch:
    """Wu-Manber tables for windows of `length` word numbers each, as flat arrays.

    `words` holds all item words in a row; a window is a place in it. The shift
    table has one byte for each hashed pair of words. Pairs that share a slot keep
    the smaller shift, so a collision costs a comparison but never a match. Where no
    skip is possible, the prefix table sorts out most windows that begin otherwise.
    Windows with equal words are kept once, with the list of their owners.
    """

    PAIR = 0x9E3779B1
    HASH = np.uint64(0xD6E8FEB86659FD93)

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.words, self.length = words, length
        # The shift depends on the last two words; windows of one word have no second.
        self.pair, block = (self.PAIR, 2) if length > 1 else (0, 1)
        # Mostly empty tables allow long skips; 8 MB are enough for a block of the benchmark.
        self.mask = (1 << min((32 * len(starts)).bit_length(), 23)) - 1
        shift = np.full(self.mask + 1, min(length - block + 1, 255), np.uint8)
        for end in range(block, length + 1):
            last = starts + end - 1
            shift[(words[last - 1].astype(np.int64) * self.pair + words[last]) & self.mask] = min(length - end, 255)
        self.shift = shift.tobytes()
        # The prefix table has a bit for the second word, in a slot for the first and last.
        self.second = min(1, length - 1)
        ends = (words[starts].astype(np.int64) * self.pair + words[starts + length - 1]) & self.mask
        prefix = np.zeros(self.mask + 1, np.uint8)
        np.bitwise_or.at(prefix, ends, (1 << (words[starts + self.second] & 7)).astype(np.uint8))
        self.prefix = prefix.tobytes()
        hashes = self._hash(words, starts)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        for i in range(length):
            new[1:] |= words[starts[1:] + i] != words[starts[:-1] + i]
        first = np.flatnonzero(new)
        self.hashes, self.starts = hashes[first], starts[first].astype(np.int32)
        self.owners, self.owned = owners[order], np.r_[first, len(order)].astype(np.int32)

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for i in range(self.length):
            total = (total + words[starts + i].astype(np.uint64)) * self.HASH
        return total

    def find(self, text: list[bytes], number: Callable[[bytes, int], int]) -> np.ndarray:
        """Starts of all occurrences in a text, and which window occurs there; `number` gives a word's number."""
        shift, pair, mask, length = self.shift, self.pair, self.mask, self.length
        prefix, second, end, n, stops = self.prefix, self.second, length, len(text), []
        while end <= n:
            last = number(text[end - 1], 0)
            step = shift[(number(text[end - 2], 0) * pair + last) & mask]
            if not step:
                start, step = end - length, 1
                if prefix[(number(text[start], 0) * pair + last) & mask] >> (number(text[start + second], 0) & 7) & 1:
                    stops.append(end)
            end += step
        if not stops:
            return _NONE
        at, found = np.array(stops) - length, [_NONE]
        place = at
        if len(stops) * length < n:  # Only the words of windows to compare need a number.
            text, place = [w for end in stops for w in text[end - length : end]], np.arange(len(stops)) * length
        words = np.array([number(w, 0) for w in text], np.int32)
        wanted = self._hash(words, place)
        window = np.searchsorted(self.hashes, wanted)
        while len(at):  # Different windows with one hash lie side by side.
            near = self.hashes[np.minimum(window, len(self.hashes) - 1)] == wanted
            near &= window < len(self.hashes)
            at, place, window, wanted = at[near], place[near], window[near], wanted[near]
            same = np.ones(len(at), bool)
            for i in range(length):
                same &= words[place + i] == self.words[self.starts[window] + i]
            found.append(np.stack([at[same], window[same]]))
            window = window + 1
        return np.concatenate(found, axis=1)

    def owners_of(self, windows: np.ndarray) -> np.ndarray:
        """Numbers of the items that hold any of the given windows."""
        windows = np.unique(windows)
        first, count = self.owned[windows], self.owned[windows + 1] - self.owned[windows]
        return np.unique(self.owners[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)])


class WindowSearch:
    """Finds windows of benchmark items; windows of equal length share one set of tables."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items: list[str | None] = []
        flat, by_length = array("i"), {}
        for item, text in items:
            words, begin = words_of(text), len(flat)
            # Words that no item has get number 0 in a document.
            flat.extend(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            if words:
                length = min(len(words), window)
                starts = np.arange(begin, len(flat) - length + 1)
                by_length.setdefault(length, []).append((starts, np.full(len(starts), len(self.items), np.int32)))
                self.items.append(item)
        words = np.array(flat, np.int32)
        self.searches = [ShiftSearch(words, *map(np.concatenate, zip(*parts)), length) for length, parts in by_length.items()]

    def search(self, text: bytes | None) -> dict:
        """Number of words and of hit words, hit word ranges (start, end, start, end, ...) and ids of the items found."""
        words = words_of(text)
        starts, ends, rows = [], [], set()
        for search in self.searches:
            at, windows = search.find(words, self.numbers.get)
            if len(at):
                starts.append(at)
                ends.append(at + search.length)
                rows.update(search.owners_of(windows).tolist())
        spans = join_ranges(np.concatenate(starts), np.concatenate(ends)) if starts else []
        items = {self.items[r] for r in rows} - {None}
        return {"n_words": len(words), "n_hit": sum(spans[1::2]) - sum(spans[::2]), "spans": spans, "items": sorted(items)}


def _blocks(benchmark: DataFrame, key: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """Benchmark rows in blocks of about `block_bytes`, so that no search table outgrows a worker."""
    rows, size = [], 0
    for row in benchmark.select(F.col(key).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        rows.append((row[0], bytes(row[1]) if row[1] is not None else None))
        size += len(rows[-1][1] or b"")
        if size >= block_bytes:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _searched(shared: Broadcast, text: Column) -> Column:
    make = lambda: lambda texts: [shared.value.search(t) for t in texts]
    return arrow_column(make, FOUND_SCHEMA, FOUND)(text.cast("binary"))


def _join_spans(spans: list[int]) -> list[int]:
    both = np.array(spans, np.int64)
    return join_ranges(both[::2], both[1::2])


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = 8 << 20, into: str = "found",
) -> DataFrame:
    """`docs` with a struct column: n_words, n_hit, spans of hit words and the sorted ids of the items found.

    A benchmark of up to `block_bytes` is searched in one pass over the
    documents. For a larger one the documents are stored once and read for each
    block; only row numbers, spans and item ids are kept from block to block.
    Items without a word are never found; an item without an id gives hits but
    no id. Null and empty documents have no words, repeated rows are marked
    alike, and no documents give none.
    """
    context, blocks = docs.sparkSession.sparkContext, _blocks(benchmark, item_key, item_text, block_bytes)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return docs.withColumn(into, _searched(context.broadcast(WindowSearch(first, window)), F.col(text)))
    # Inside a struct, no column of the documents can clash with the row number.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    parts = []
    for block in chain([first, second], blocks):
        shared = context.broadcast(WindowSearch(block, window))
        found = rows.select("row", _searched(shared, F.col("doc")[text]).alias("found")).select("row", "found.*")
        # The first block gives every row its number of words.
        parts.append(stored(found.where("n_hit > 0") if parts else found, "passages"))
        shared.destroy()
    together = lambda c: F.flatten(F.collect_list(c)).alias(c)
    marks = reduce(DataFrame.union, parts).groupBy("row").agg(F.max("n_words").alias("n_words"), together("spans"), together("items"))
    joined = arrow_column(lambda: lambda lists: [_join_spans(x) for x in lists], "array<long>", pa.list_(pa.int64()))
    marks = marks.withColumn("spans", joined("spans")).withColumn("items", F.array_sort(F.array_distinct("items")))
    # Subtracting each time from what follows leaves the ends less the starts.
    n_hit = F.expr("aggregate(spans, 0L, (total, x) -> x - total)").alias("n_hit")
    marks = marks.select("row", F.struct("n_words", n_hit, "spans", "items").alias("found"))
    return rows.join(marks.hint("merge"), "row").select("doc.*", F.col("found").alias(into))


def contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in `share` is a hit."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: word and hit counts, the items found (as a digest) and the verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "found.*")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
