"""Jaccard groups, token alignment and whitening against brute force; all texts and vectors are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hydrotherm.llm import jaccard_join, token_alignment, whitening

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        folded = folded.replace(c, " ")
    words = [w for w in folded.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(rows):
    """Component of every row by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    names = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            names[find(i)] = min(names.get(find(i), k), k)
    return sorted((str(k), len(sets[i]), str(names.get(find(i)))) for i, (k, _) in enumerate(rows))


def altered(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def similar_texts():
    """Texts of 5 to 1,500 words with a few words changed, sharing a passage, so that many pairs lie close to the threshold."""
    rng, rows = random.Random(5), []
    passage = rng.choices(WORDS, k=40)
    for size in (5, 8, 9, 10, 12, 14, 16, 20, 25, 30, 60, 150, 400, 1500):
        for _ in range(4):
            base = rng.choices(WORDS, k=size)
            rows += [" ".join(altered(rng, base, k)) for k in (0, 0, 1, 1, 2, 3, size // 60, size // 40, size // 30)]
            rows += [" ".join(base[:-1]), " ".join(base[1:]), " ".join(base + passage), " ".join(passage + base[::-1])]
    return [(i, t) for i, t in enumerate(rows)]


def groups_of(spark, rows, schema="doc_id long, text string"):
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, schema))
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found.collect())


def test_jaccard_groups_equal_brute_force(spark):
    rows = similar_texts()
    assert groups_of(spark, rows) == brute_groups(rows)


def test_jaccard_groups_of_odd_rows(spark):
    long_text = " ".join(random.Random(1).choices(WORDS, k=60_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (None, "one two"), (4, "one two"), (7, long_text), (8, long_text + " end"), (7, "other text")]
    assert groups_of(spark, rows) == brute_groups(rows)


def test_jaccard_groups_of_an_empty_table_and_with_clashing_names(spark):
    assert groups_of(spark, []) == []
    docs = spark.createDataFrame([(1, "a b c", 5, 6), (2, "a b c", 5, 6)], "doc_id long, text string, n long, row long")
    assert {r.component_id for r in jaccard_join.jaccard_groups(docs).collect()} == {1}


@pytest.mark.parametrize("limit", [0, 9, 24])
def test_light_sets_are_grouped_alike_at_any_boundary(spark, monkeypatch, limit):
    rows = [r for r in similar_texts() if len(r[1].split()) <= 35]
    monkeypatch.setattr(jaccard_join, "boundary", lambda sizes: limit)
    assert groups_of(spark, rows) == brute_groups(rows)


@pytest.mark.parametrize("frequent", [50, 1 << 18])
def test_jaccard_groups_are_the_same_when_frequent_shingles_come_last(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "PART", 1)
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rows = similar_texts()
    assert groups_of(spark, rows) == brute_groups(rows)


def test_texts_that_share_a_long_passage_are_not_compared_in_pairs(spark, monkeypatch):
    rng, keep, compared = random.Random(8), jaccard_join.stored, []
    passage = rng.choices(WORDS, k=270)
    rows = [(i, " ".join(passage + rng.choices(WORDS, k=130))) for i in range(60)]

    def watched(df, name):
        table = keep(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", watched)
    monkeypatch.setattr(jaccard_join, "PART", 1, raising=False)
    assert groups_of(spark, rows) == brute_groups(rows)
    assert compared and sum(compared) < len(rows)


def test_boundary_is_where_the_total_cost_is_least():
    assert jaccard_join.boundary({}) == 0
    # Ten sets of 9 shingles enumerate few subsets; those of 20 would enumerate far more than they scan.
    limit = jaccard_join.boundary({9: (10, 5000), 20: (10, 400)})
    assert 9 <= limit < 20


def tokenizer_paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(rows):
    """Groups by one pair of pointers a text, then counts of id pairs over all texts."""
    paths = tokenizer_paths()
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    decode, found, documents = token_alignment.byte_of_character(), [], Counter()
    for key, text in rows:
        groups, a, b = [], [], []
        if text:
            encoded, ids = one.encode(" " + text, add_special_tokens=False), two.encode(text)
            spell = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
            a = [(i, bytes(decode[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
            b = [(i, spell(i)) for i in ids]
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                a, b = [], []
        ends = [set(np.cumsum([len(t) for _, t in side])) for side in (a, b)]
        for side, place in ((a, 0), (b, 1)):
            at, group = 0, 0
            for i, t in side:
                while len(groups) <= group:
                    groups.append(([], []))
                groups[group][place].append(i)
                at += len(t)
                group += at in ends[0] and at in ends[1]
        links = [(x, y) for left, right in groups for x in left for y in right]
        documents.update(set(links))
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((key, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    top = {}
    for (x, _), n in documents.items():
        top[x] = max(top.get(x, 0), n)
    return sorted(
        (str(key), n_a, n_b, n_groups, len(links), sum(documents[p] == top[p[0]] for p in links), sum(documents[p] for p in links), digest)
        for key, n_a, n_b, n_groups, links, digest in found
    )


ALIGNED_TEXTS = [
    (1, None), (2, ""), (3, " "), (4, "The cat sat."), (4, "The cat sat."), (5, "  two  spaces\n\n\tand tabs "), (6, "naïve café 中文字符 \U0001f600\U0001f600"),
    (7, "<|endoftext|> and </s> are text"), (8, "a▁b changes its bytes"), (9, "12345 67 don't it's"), (None, "word " * 9000), (10, "=" * 500), (11, " " * 6000 + "x"),
]


@pytest.mark.parametrize("common", [1 << 18, 4])
def test_alignment_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    docs = spark.createDataFrame([(*r, "x") for r in ALIGNED_TEXTS], "doc_id long, text string, row string").repartition(3)
    found = token_alignment.align_tokens(docs, *tokenizer_paths()).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == brute_alignment(ALIGNED_TEXTS)


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_paths()).collect() == []


def test_lanes_of_one_text_give_the_same_cuts():
    rng = np.random.default_rng(2)
    a, b = (np.unique(np.append(rng.integers(1, 3000, 900), 3000)) for _ in range(2))
    common = np.intersect1d(a, b)
    for lane in (5, 100, 10_000):
        last_a, last_b = token_alignment.lockstep(a, b, np.array([0]), lane)
        assert a[last_a].tolist() == b[last_b].tolist() == common.tolist()


@pytest.mark.parametrize("size", [1, 2, 7, 60])
def test_components_equal_a_direct_solver(size):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((4 * size, size)) * np.linspace(0.2, 3, size)
    matrix = rows.T @ rows / len(rows)
    found = list(whitening.components_of(matrix))
    values, vectors = np.linalg.eigh(matrix)
    assert np.allclose([e for e, _ in found], values[::-1], rtol=1e-12)
    own = np.stack([v for _, v in found], 1)
    assert np.allclose(np.abs((own * vectors[:, ::-1]).sum(0)), 1, atol=1e-10)


def test_components_of_equal_eigenvalues():
    found = list(whitening.components_of(np.diag([3.0, 2.0, 2.0, 0.0])))
    assert np.allclose([e for e, _ in found], [3, 2, 2, 0])
    own = np.stack([v for _, v in found])
    assert np.allclose(own @ own.T, np.eye(4))


def test_whitened_rows(spark):
    rng = np.random.default_rng(9)
    vectors = [v.tolist() for v in rng.standard_normal((80, 5)) * [1, 2, 3, 4, 5]]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(100, None, 0), (101, [1.0, None, 1.0, 1.0, 1.0], 0), (102, [float("nan")] * 5, 0), (103, [float("inf")] * 5, 0), (104, [], 0), (105, [1.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int"), count=3).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 3 * len(rows) and set(found["n"]) == {n}
    for vec_id, component, _, deviation, whitened, explained, error in found.itertuples(index=False):
        assert deviation == int(((n * x[vec_id] - sums) ** 2).sum())
        assert abs(whitened) == pytest.approx(abs((x[vec_id] - sums / n) @ axes[:, -component] / values[-component] ** 0.5), abs=1e-8)
        assert explained == pytest.approx(values[-component] / values.sum()) and error < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
