"""Helpers shared by the corpus operators: tables kept between stages, text columns and Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.intermediate import discard, save, stored

__all__ = ["arrow_column", "by_slices", "discard", "fold", "save", "split_words", "stored"]

# Everything but a word: the ASCII white space that separates words.
WORD = r"[^\x20\x09-\x0D]+"

def fold(key: str, modulus: int) -> Column:
    """crc32 of a key's text, modulo `modulus`: a split that any tool can repeat. Null keys count as 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus, F.lit(0))


def arrow_column(make: Callable[[], Callable], schema: str, arrow_type: pa.DataType | None = None) -> Callable[..., Column]:
    """A column function over Arrow batches.

    `make` runs once per task and returns a function from a batch to as many
    results: from list to list, or, without an `arrow_type`, from Arrow array
    to Arrow array. The column is marked non-deterministic so that Spark never
    evaluates the function twice to push a filter down.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield pa.array(work(batch.to_pylist()), type=arrow_type) if arrow_type else work(batch)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema).asNondeterministic()


def by_slices(work: Callable[[pa.Array], pa.Array], room: int = 4 << 20) -> Callable[[pa.Array], pa.Array]:
    """`work` applied to slices of about `room` bytes of text, so that a batch of long texts never needs much memory at once."""

    def run(texts: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        starts = [0, *(np.flatnonzero(np.diff(ends // room)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([work(texts.slice(a, b - a)) for a, b in zip(starts, starts[1:]) if b > a or len(texts) == 0])

    return run


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Words of a batch of texts in one array, and where each text's words begin and the last ends; `lower` folds A-Z."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), before[parts.offsets.to_numpy()]
