"""Web archives are read back as written; token counts equal plain longest-match search; quality counts equal plain counting."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrotherm.llm import fertility, token_counts, web_archive

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages: copies, an empty and a null payload, odd addresses, a repeated row.
    html = ["<p>same</p>", "<p>héllo\r\n\r\n</p>", "<p>same</p>", None, "", "x" * 300_000]
    rows = [(i, f"http://a.example/{i}?q=ü \n", h, i) for i, h in enumerate(html)] + [(1, None, html[1], 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)
    files = web_archive.write_archives(pages, f"file://{tmp_path}/archive", sample_bytes=1000)
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    back = web_archive.read_archives(files).select("page_id", "record_type", "refers_to", "payload_bytes", "payload").collect()
    got = sorted(((r[0], r[1], r[2], r[3], None if r[4] is None else r[4].decode()) for r in back), key=str)
    size = lambda h: len((h or "").encode())
    assert got == [
        (0, "response", None, size(html[0]), html[0]), (1, "response", None, size(html[1]), html[1]), (1, "response", None, size(html[1]), html[1]),
        (2, "revisit", 0, size(html[2]), None), (3, "response", None, 0, ""),
        (4, "revisit", 3, 0, None), (5, "response", None, 300_000, html[5]),
    ]


def test_archive_files_start_with_their_dictionary(tmp_path):
    records = [web_archive.write_record(i, "http://a.example", f"<p>page {i} {random.Random(i).random()}</p>".encode() * 9, None, "2020-01-01T00:00:00Z") for i in range(200)]
    file = web_archive.ArchiveFile(f"file://{tmp_path}", web_archive.build_dictionary(records), 3)
    for r in records:
        file.write(r)
    path, count, size = file.close()
    data = open(path.removeprefix("file://"), "rb").read()
    assert data[:4] == bytes.fromhex("5d2a4d18") and len(data) == size and count == 200
    assert list(web_archive.archive_records(path, chunk=100)) == records


@pytest.mark.parametrize("count", [1, 5, 300])
def test_every_file_starts_with_the_dictionary_however_few_records_it_holds(spark, tmp_path, count):
    pages = spark.createDataFrame([(i, "http://a.example", f"<p>made-up page {i}</p>" * 20) for i in range(count)], "page_id long, url string, html string")
    files = web_archive.write_archives(pages, f"file://{tmp_path}/few", file_bytes=1)
    paths = [r["path"].removeprefix("file://") for r in files.collect()]
    assert len(paths) == count
    frames = {open(p, "rb").read()[: 8 + 100] for p in paths}
    assert len(frames) == 1 and frames.pop()[:4] == bytes.fromhex("5d2a4d18")
    assert web_archive.read_archives(files).where("record_type = 'response'").count() == count


def test_no_pages_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(none, f"file://{tmp_path}/none")).count() == 0


def longest_match(word, pieces):
    at, count = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if ("▁" if at == 0 else "") + word[at:e] in pieces), None)
        if end is None:
            return 0
        at, count = end, count + 1
    return count


def test_piece_counts_equal_plain_longest_match():
    draw = random.Random(1)
    word = lambda most: "".join(draw.choice("abc") for _ in range(draw.randint(1, most)))
    for _ in range(60):
        pieces = {("▁" if draw.random() < 0.5 else "") + word(4) for _ in range(draw.randint(1, 25))}
        automaton = token_counts.PieceCounter(pieces)
        for w in [word(12) for _ in range(50)]:
            assert automaton.count(w) == longest_match(w, pieces), (w, pieces)


def greedy_count(word, pieces):
    rest, count = "▁" + word, 0
    while rest:
        end = next((e for e in range(len(rest), 0, -1) if rest[:e] in pieces), None)
        if end is None:
            return 0
        rest, count = rest[end:], count + 1
    return count


def test_a_lone_word_start_counts_as_a_piece():
    pieces = {"▁", "▁a", "▁19x", *"0123456789abñoéю中文字很长", "90", "ño", "中文"}
    automaton = token_counts.PieceCounter(pieces)
    assert automaton.count("2357") == 5
    for w in ["1990", "19", "19x0", "año", "ñoño", "éa", "中文字很长", "长中文", "a中文", "ab?", "?"]:
        assert automaton.count(w) == greedy_count(w, pieces), w
    draw = random.Random(8)
    word = lambda most: "".join(draw.choice("abc") for _ in range(draw.randint(1, most)))
    for _ in range(60):
        pieces = {"▁"} | {("▁" if draw.random() < 0.5 else "") + word(4) for _ in range(draw.randint(1, 25))}
        automaton = token_counts.PieceCounter(pieces)
        for w in [word(12) for _ in range(50)]:
            assert automaton.count(w) == greedy_count(w, pieces), (w, pieces)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the public tokenizer files")
def test_public_vocabulary_spells_numbers_accents_and_chinese():
    pieces = set(token_counts.vocabulary_pieces(MODEL))
    automaton = token_counts.PieceCounter(pieces)
    for w in ["1990", "3.14", "ñandú", "Élan", "Übermut", "我们在这里学习语言", "house"]:
        assert automaton.count(w) == greedy_count(w, pieces) > 0, w


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, " \n\t", 0), (3, "ab  a\x0bz", 0), (3, "ab  a\x0bz", 0)], "doc_id long, text string, n_tokens int")
    counted = docs.select("doc_id", token_counts.token_counts(spark, F.col("text"), ["▁a", "b"]).alias("c")).select("doc_id", "c.*")
    assert sorted(map(tuple, counted.collect())) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 3, 4, 1), (3, 3, 4, 1)]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the public tokenizer files")
def test_quality_counts_equal_plain_counting(spark):
    draw = random.Random(2)
    texts = ["", None, "one two", "a b c a b c", "\n \n#x\n#x\nä|ö"] + [
        "".join(draw.choice(["the ", "house ", "of\n", "grün ", "%", "x\t"]) for _ in range(draw.randint(1, 200))) for _ in range(20)
    ]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    rows = {r["doc_id"]: r for r in fertility.judge(docs, MODEL).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        hit = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\f")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))
        assert tuple(rows[i][c] for c in fertility.COUNTS[:5]) == want
        assert rows[i]["base_failed"] == (len(words) < 50 or 2 * len(hit) > len(words))
    assert fertility.judge(docs.where("false"), MODEL).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the public tokenizer files")
def test_texts_off_their_language_are_rejected(spark):
    draw = random.Random(9)
    words = "the house stands near river and people walk along its green banks every morning while children play under old trees".split()
    made_up = lambda: "".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(5))
    # Made-up texts: ordinary ones, and some in which one word of fifteen is a jumble of letters.
    text = lambda junk: " ".join(made_up() if junk and k % 15 == 0 else draw.choice(words) for k in range(300))
    docs = spark.createDataFrame([(i, text(i >= 80), "en") for i in range(88)], "doc_id long, text string, lang string")
    rows = fertility.judge(docs, MODEL).collect()
    assert not any(r["base_failed"] for r in rows)
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(80))
