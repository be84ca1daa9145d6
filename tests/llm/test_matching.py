"""Near-duplicates, benchmark passages and vector search against brute force."""

import random
import re

import numpy as np
import xxhash

from procurisk.llm import decontamination, simhash, vector_search


def components(ids, linked):
    """Smallest reachable id of each, by repeated relabelling."""
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprint_is_a_majority_vote():
    words = "the quick brown fox jumps".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.text_fingerprint(b"The quick\tBROWN  fox\njumps") % 2**64 == expected


def test_near_links_find_every_pair_of_three_bits(spark):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(25)]
    prints = {p ^ sum(1 << b for b in draw.sample(range(64), n)) for p in base for n in (0, 1, 2, 3, 4)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    links = {(r.a, r.b) for r in simhash.near_links(rows).collect()}
    brute = components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert components(signed, lambda a, b: (a, b) in links) == brute


def test_lookup_finds_the_same_links_as_pairs():
    draw = np.random.default_rng(2)
    prints = np.unique(draw.integers(0, 1 << 12, 300))
    keys = np.zeros(len(prints), np.int64)
    found = []
    for limit in (10, 10_000):
        links = simhash.Links()
        simhash.link_within_keys(keys, prints, links, max_bits=2, enumerate_above=limit)
        found.append(dict(zip(*(x.tolist() for x in links.folded()))))
    assert found[0] == found[1] and found[0]


def test_documents_without_words_are_duplicates(spark, documents):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6}
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_benchmark_overlap_is_exact(spark):
    draw = random.Random(4)

    def text(n):
        return " ".join(draw.choice(["a", "B", "c", "É", "é", "d9"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([25, 14, 10, 9, 3, 40])] + [(6, ""), (7, None), (None, "q w"), (8, text(12))] * 2
    texts = [text(n) for n in (0, 1, 5, 9, 10, 11, 300)] + [text(20) + ", " + items[k][1] + "! " + text(9) for k in (0, 1, 2, 5)] + [None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))

    def words(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    windows = {}
    for item, value in items:
        own = words(value)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    for row in found.collect():
        own, hit, met = words(texts[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    met |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(met - {None}))
    assert found.count() == len(texts)


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(6)
    rows = np.concatenate((draw.integers(-900, 900, (300, 8)), np.repeat(draw.integers(-900, 900, (1, 8)), 60, axis=0)))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(999, None)], "vec_id long, vector array<long>")
    queries = table.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = vector_search.top_k(table, queries, 5).collect()
    for query in range(0, 360, 20):
        score = rows @ rows[query]
        best = sorted((i for i in range(360) if i != query), key=lambda i: (-score[i], i))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n, i, score[i]) for n, i in enumerate(best, 1)]
    assert vector_search.top_k(table.limit(0), queries.limit(0), 5).count() == 0
