"""Similar documents against comparing all pairs of shingle sets."""

import random

import numpy as np

from procurisk.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets, percent):
    label = dict(zip(sets, sets))
    links = [(i, j) for i, a in sets.items() for j, b in sets.items()
             if i < j and a and 100 * len(a & b) >= percent * len(a | b)]
    for _ in sets:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_groups_are_those_of_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one two", "ONE two", "one  two three four", "\0 a b c d", "a\0 b c d e", "é É", "é é"]
    for size in (5, 6, 12, 60, 300):
        words = [f"w{draw.randrange(10_000)}" for _ in range(size)]
        for _ in range(12):  # copies with up to four words changed, from alike to different
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(size)] = f"n{draw.randrange(10_000)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(5)
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(sets, 85)
    assert 30 < len(set(expected.values())) < len(texts)
    for block in (200, minhash.SET_BLOCK):  # groups of candidates in blocks, and whole
        monkeypatch.setattr(minhash, "SET_BLOCK", block)
        found = minhash.near_duplicates(docs).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_no_documents(spark, documents):
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def test_registers_estimate_the_similarity_of_sets_of_any_size():
    draw = np.random.default_rng(4)
    for size in (20, 200, 20_000):
        for share in (0.5, 0.9):
            estimates = []
            for _ in range(60):
                values = draw.integers(0, 2**64, size, dtype=np.uint64)
                common = int(size * share)
                a = np.unique(values[:(size + common) // 2])
                b = np.unique(values[(size - common) // 2:])
                agreeing = (minhash.registers(a) == minhash.registers(b)).mean()
                estimates.append(minhash.similarity(agreeing, np.float64(len(a)), np.float64(len(b))))
            assert abs(np.mean(estimates) - share) < 0.03


def test_chance_of_agreement_between_unrelated_sets():
    draw = np.random.default_rng(9)

    def unrelated():
        return minhash.registers(np.sort(draw.integers(0, 2**64, 1000, dtype=np.uint64)))

    agreeing = np.mean([(unrelated() == unrelated()).mean() for _ in range(8000)])
    assert agreeing > 1e-4 and abs(minhash.similarity(agreeing, np.float64(1000), np.float64(1000))) < 4e-5
