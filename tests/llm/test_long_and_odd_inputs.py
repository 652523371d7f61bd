"""Very long texts, missing ids, empty tables and clashing column names. All secrets are made up."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydrotherm.llm import language_id, secret_scan

# Patterns and least lengths of the three known kinds, as Python searches them.
KNOWN = [
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
CANDIDATE = re.compile(secret_scan.CANDIDATE)


@pytest.fixture(scope="module")
def models(spark):
    words = spark.createDataFrame([(i, "total_amount customer_name parse_header " * 5) for i in range(50)], "doc_id long, text string")
    return secret_scan.train(secret_scan.labelled_strings(words))


def spans_by_hand(text, table, margin=15.0):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p, g, n) in enumerate(KNOWN) for m in p.finditer(text) if len(m[g]) >= n]
    for m in CANDIDATE.finditer(text):
        codes = [0, *map(ord, m[0])]
        score = sum(table[a * secret_scan.CODES + b] for a, b in zip(codes, codes[1:]))
        if score > margin and not any(s < m.end() and m.start() < e for s, _, e, kind in found if kind != "random"):
            found.append((m.start(), len(KNOWN), m.end(), "random"))
    return sorted(found)


def redacted_by_hand(text, spans):
    out, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            out += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_spans_and_redaction_equal_a_plain_search(spark, models):
    draw = random.Random(3)
    digest = lambda: hashlib.sha256(str(draw.random()).encode()).hexdigest()
    parts = [
        lambda: "é𝄞 text\n", lambda: digest()[: draw.randint(10, 30)], lambda: "Token: " + digest()[: draw.randint(8, 20)], lambda: " ",
        lambda: "AKIA" + digest().upper()[: draw.randint(10, 18)], lambda: "password=secret=", lambda: "Zx9kQ2vB7nRt4LwYp8sJd3Hg", lambda: "-",
    ]
    texts = ["".join(draw.choice(parts)() for _ in range(draw.randint(0, 30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, models).select("doc_id", "secrets", secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean"))
    for r in found.collect():
        want = spans_by_hand(texts[r["doc_id"]], models)
        assert [tuple(s) for s in r["secrets"]] == want
        assert r["clean"] == redacted_by_hand(texts[r["doc_id"]], want)


def test_a_megabyte_of_hashes_takes_seconds(spark, models):
    text = " ".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(25_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    found = secret_scan.find_secrets(docs, models).select(F.size("secrets").alias("n"), secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean"))
    (row,) = found.collect()
    assert row["n"] == 25_000 and row["clean"] == " ".join(["<secret>"] * 25_000)
    assert time.monotonic() - start < 60


def test_secrets_of_an_empty_table_and_clashing_names(spark, models):
    docs = spark.createDataFrame([("a", "token=abcdefghijklmnop", 1, 2)], "secrets string, text string, _found int, _known int")
    assert secret_scan.find_secrets(docs.where("false"), models).count() == 0
    (row,) = secret_scan.find_secrets(docs, models).collect()
    assert (row["_found"], row["_known"], len(row["secrets"])) == (1, 2, 1)


def test_languages_are_learned_and_filled_in_without_ids(spark, tmp_path):
    draw = random.Random(4)
    syllables = {"xa": ["the", "ing", "and"], "xb": ["ción", "que", "los"], "xc": ["sch", "ung", "ein"]}
    prose = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(30))
    rows = [(None, prose(lang), lang if i % 3 else None, lang) for i in range(60) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    assert language_id.train(docs, per_label=10).languages == ["xa", "xb", "xc"]
    kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("lang = truth").count() == len(rows)


def test_packed_ngrams_come_back():
    for text in ("", "a", "The thing", "é" * 50, " ".join(map(str, range(5000)))):
        assert language_id.unpack(language_id.pack(text)).tolist() == np.unique(language_id.spectrum(text)).tolist()


@pytest.mark.parametrize("n_rows", [0, 3])
def test_stages_take_empty_tables_and_clashing_names(spark, tmp_path, n_rows):
    names = ["copy", "_row", "_language", "_passages", "_secrets", "_clean", "_copies", "a.b"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` int" for n in names)
    texts = ["the first text of three that differ in all their words", "another with a token=abcdefghijklmnop in it", "ein kurzer dritter Satz"]
    rows = [(i, t, "xa", "s", len(t), *range(len(names))) for i, t in enumerate(texts)][:n_rows]
    docs = given = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == [*given.columns, "_copy"]
    out = sorted(docs.collect())
    assert [r["doc_id"] for r in out] == list(range(n_rows)) and all(list(r[5:-1]) == list(range(len(names))) for r in out)
    assert [r["n_chars"] for r in out] == [len(r["text"]) for r in out]
