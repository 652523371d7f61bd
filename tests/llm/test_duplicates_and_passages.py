"""Near-duplicate groups and benchmark hits equal brute force over made-up texts and fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from hydrotherm.llm import decontaminate, simhash
from hydrotherm.operators.components import _nearest, components
from tests.conftest import plan_text


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 6), (7, 7), (200, 201)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for link in links for x in link}
    assert got == groups_of(nodes, links)


def test_fingerprint_follows_its_definition():
    draw = random.Random(3)
    for n in (1, 2, 3, 4, 50):
        words = [draw.choice(["Ab", "b", "ÄC", "d"]) for _ in range(n)]
        lower = [w.replace("A", "a").replace("C", "c") for w in words]
        shingles = [" ".join(lower[i : i + 3]) for i in range(max(1, n - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(" \n".join(words).encode()) % (1 << 64) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \t") == 0


@pytest.mark.parametrize(("distance", "segments", "full"), [(2, 2, 512), (2, 2, 4), (3, 4, 3), (1, 2, 1)])
def test_close_fingerprints_are_linked_as_by_brute_force(spark, distance, segments, full):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(20)})
    signed = {simhash._signed(p): p for p in prints}
    pairs = simhash.close_pairs(spark.createDataFrame([(s,) for s in signed], "fp long"), distance, segments, full).collect()
    links = [(signed[r["a"]], signed[r["b"]]) for r in pairs]
    close = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= distance]
    assert groups_of(prints, links) == groups_of(prints, close)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(5, text, 1), (3, text.upper(), 1), (9, None, 1), (8, "", 1), (None, text, 1), (5, text, 1)], "doc_id long, text string, fp int")
    got = sorted(((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect()))
    assert got == [(0, 3), (3, 3), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def brute_force(text, items, window):
    words, hit, found = decontaminate.words_of(text.encode()), set(), set()
    for item, t in items:
        own = decontaminate.words_of((t or "").encode())
        for start in range(max(len(own) - window, 0) + 1 if own else 0):
            p = own[start : start + window]
            for at in range(len(words) - len(p) + 1):
                if words[at : at + len(p)] == p:
                    hit |= set(range(at, at + len(p)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_passages_equal_brute_force(spark, block_bytes):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice("abA-é") for _ in range(n))
    items = [(i, text(draw.randint(1, 12))) for i in range(12)] + [(90, None), (91, "--"), (92, "b")]
    texts = ["", "a"] + [text(draw.randint(5, 80)) for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, None)], "doc_id long, text string")
    marked = decontaminate.mark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes)
    for r in marked.collect():
        assert (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) == brute_force(r["text"] or "", items, 5)


def test_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = decontaminate.mark_passages(docs, spark.createDataFrame([], "item_id long, text string")).first()["found"]
    assert (found["n_words"], found["n_hit"], found["items"]) == (2, 0, [])


def test_joins_that_grow_with_the_corpus_are_never_broadcast(spark):
    # Both plans start from tables that Spark knows to be small.
    assert "Broadcast" not in plan_text(simhash.close_pairs(spark.range(100).withColumnRenamed("id", "fp")))
    docs = spark.createDataFrame([(1, "one text of few words"), (2, "another short text of more words")], "doc_id long, text string")
    assert "Broadcast" not in plan_text(simhash.near_duplicates(docs))


def test_links_are_never_broadcast(spark):
    assert "Broadcast" not in plan_text(_nearest(spark.range(100).selectExpr("id as u", "id as v")))
