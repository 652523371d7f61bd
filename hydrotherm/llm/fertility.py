"""Document quality by what a public tokenizer makes of the text.

Ordinary prose of a language yields a steady number of characters per token, few
characters that fall back to bytes, and a varied mix of tokens. Documents far outside
the range of their language are rejected, as are very short and very repetitive ones.
The ranges are measured on the corpus itself, over all documents.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import arrow_column, split_words, stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens"]
# The least width that the middle half of a measure counts with. Ordinary prose spreads wider than this in characters
# per token and in entropy; the floor is for a middle half without any width, as byte tokens mostly have.
MEASURES = {"chars_per_token": 0.02, "byte_share": 0.02, "token_entropy": 0.05}


def repeated_words(ids: np.ndarray, span: int = 3) -> int:
    """Words inside windows of `span` words that occur at least twice, the first time included."""
    n = len(ids) - span + 1
    if n < 2:
        return 0
    window = ids[:n].astype(np.int64)
    for k in range(1, span):
        # Number the windows so far, so that any number of distinct words fits in the pair.
        _, window = np.unique(window, return_inverse=True)
        window = (window.astype(np.int64) << 32) | ids[k : n + k]
    _, which, counts = np.unique(window, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    hit = np.zeros(len(ids), bool)
    for k in range(span):
        hit[k : n + k] |= again
    return int(hit.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def evenness(tokens: np.ndarray, size: int) -> float:
    """Entropy of the token mix, as a share of the most that so many tokens can have."""
    if len(tokens) < 2:
        return 1.0
    counts = np.bincount(tokens, minlength=size)
    counts = counts[counts > 0]
    return float((np.log2(len(tokens)) - (counts * np.log2(counts)).sum() / len(tokens)) / np.log2(min(len(tokens), size)))


def _measurer(model: bytes, block: int = 512):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    is_byte = np.array([processor.is_byte(i) for i in range(size)])

    def measure_block(texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts, lower=False)
        coded = words.dictionary_encode()
        ids = coded.indices.to_numpy()
        pieces = processor.encode(coded.dictionary.to_pylist(), num_threads=1)
        lengths = np.array([len(p) for p in pieces], np.int64)
        flat = np.array([i for p in pieces for i in p], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        chars = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64)
        rows = []
        for k, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            own, text = ids[bounds[k] : bounds[k + 1]], text or b""
            n = lengths[own]
            at = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(own) else own, n) + np.arange(n.sum())
            tokens = flat[at]
            rows.append((
                len(own), chars[own].sum(), len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), repeated_words(own),
                len(tokens), is_byte[tokens].sum(), evenness(tokens, size),
            ))
        columns = list(zip(*rows))
        return pa.StructArray.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:-1]], pa.array(columns[-1], pa.float64())], [*COUNTS, "token_entropy"])

    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([measure_block(texts[i : i + block]) for i in range(0, len(texts), block)])

    return measure


def measures(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Struct column of word, symbol, line and token counts and the evenness of the token mix, over whole texts."""
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", token_entropy double"
    return arrow_column(lambda: _measurer(shared.value), schema)(text)


def judge(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", language: str = "lang", reach: float = 3.0) -> DataFrame:
    """Measures and verdict for every row of `docs`.

    base_failed marks texts of under 50 words or of which over half the words
    repeat. Of the others, those are kept whose characters per token, share of
    byte tokens and token evenness lie within `reach` widths of the middle
    half of their language (a null language counts as one). Null and empty texts fail.
    """
    measured = docs.select(F.col(key).alias("k"), F.col(language).alias("l"), measures(docs.sparkSession, F.col(text), model_path).alias("m"))
    per_token = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    measured = measured.select("k", "l", "m.*").withColumns({
        "chars_per_token": per_token, "byte_share": F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1)),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    measured = stored(measured, "measures")
    quarter = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"q_{m}") for m in MEASURES]
    bands = measured.where(~F.col("base_failed")).groupBy(F.col("l").alias("band")).agg(*quarter)
    inside = F.lit(True)
    for m, least in MEASURES.items():
        low, high = F.col(f"q_{m}")[0], F.col(f"q_{m}")[1]
        width = reach * F.greatest(high - low, F.lit(least))
        inside = inside & F.col(m).between(low - width, high + width)
    joined = measured.join(bands, F.col("l").eqNullSafe(F.col("band")), "left")
    return joined.select(F.col("k").alias(key), *COUNTS, *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Quality measures and verdict of every document; `tokenizers` is the folder of public vocabularies (default: TOKENIZER_DIR)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
