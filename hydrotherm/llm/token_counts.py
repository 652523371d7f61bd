"""Token counts of documents under a word-piece vocabulary, without building the pieces.

Greedy longest-match tokenisation restarts inside a word whenever a piece ends, which
costs quadratic time in the worst case. A trie of the vocabulary with failure links
avoids that: where no character matches, the link leads to the node that the rest of
the text would have reached after the longest pieces were cut off, and a number stored
with the link says how many pieces those were.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import arrow_column, split_words

START = "▁"
START_NODE, INNER_NODE = 0, 1


def vocabulary_pieces(path: str) -> list[str]:
    """Pieces of a SentencePiece model file, without control and byte pieces; word starts carry START."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter:
    """Linear-time longest-match automaton over pieces that start a word (with START) and pieces inside words."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends: set[int] = set()
        lone_start = False
        for piece in pieces:
            lone_start |= piece == START
            node, rest = (START_NODE, piece[1:]) if piece.startswith(START) else (INNER_NODE, piece)
            for c in rest:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            if rest:
                ends.add(node)
        # Where to go on after a mismatch (-1: nowhere) and how many pieces that cuts off.
        self.fail, self.cut = [-1] * len(self.next), [0] * len(self.next)
        if lone_start:
            # A word of which no longer piece begins with START spends one piece on START alone.
            self.fail[START_NODE], self.cut[START_NODE] = INNER_NODE, 1
        level = [START_NODE, INNER_NODE]
        while level:
            below = []
            for node in level:
                for c, child in self.next[node].items():
                    below.append(child)
                    if child in ends:
                        self.fail[child], self.cut[child] = INNER_NODE, 1
                        continue
                    back, pieces_cut = self.fail[node], self.cut[node]
                    while back >= 0 and c not in self.next[back]:
                        pieces_cut += self.cut[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[child], self.cut[child] = self.next[back][c], pieces_cut
            level = below

    def count(self, word: str) -> int:
        """Number of pieces of a word; 0 if the vocabulary cannot spell it."""
        after, fail, cut = self.next, self.fail, self.cut
        node = total = 0
        for c in word:
            while c not in after[node]:
                if fail[node] < 0:
                    return 0
                total += cut[node]
                node = fail[node]
            node = after[node][c]
        while node != INNER_NODE:
            if fail[node] < 0:
                return 0
            total += cut[node]
            node = fail[node]
        return total


def _counter(automaton: PieceCounter):
    def count(texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts, lower=False)
        coded = words.dictionary_encode()
        each = np.array([automaton.count(w) for w in coded.dictionary.to_pylist()], np.int64)
        found = each[coded.indices.to_numpy()]
        per_text = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), per_text(np.maximum(found, 1)), per_text((found == 0).astype(np.int64))], ["n_words", "n_tokens", "n_unknown"])

    return count


def token_counts(spark: SparkSession, text: Column, pieces: Iterable[str]) -> Column:
    """Struct column of a text column: n_words, n_tokens and n_unknown, the words that count as one unknown token.

    Words are separated by ASCII white space. Null and empty texts have no tokens.
    """
    shared = spark.sparkContext.broadcast(PieceCounter(pieces))
    return arrow_column(lambda: _counter(shared.value), "n_words long, n_tokens long, n_unknown long")(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; `tokenizers` is the folder of public vocabularies (default: TOKENIZER_DIR)."""
    pieces = vocabulary_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_counts(spark, F.col("text"), pieces).alias("c")).select("doc_id", "c.*")
