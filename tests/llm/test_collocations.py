"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from procurisk.llm import collocations


def brute_force(docs, support, best):
    counts, total, rows = {}, Counter(), []
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in known.keys() - covered:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, phrase.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1)]
    return rows


def test_same_phrases_and_scores_however_texts_are_sharded(spark, monkeypatch):
    draw = random.Random(8)
    signs = ["a", "B", "b", "été", "\0x", " ", "  ", "\t", " ", ".", "\n", "New York City"]
    texts = [(draw.choice(["en", "fr", None]), "".join(draw.choices(signs, k=draw.randrange(120)))) for _ in range(150)]
    texts += [("en", None), ("xx", ""), ("en", "one long walk " * 3000)]
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in texts], "lang string, text string, phrase string, n int")
    for shard in (300, collocations.SHARD_BYTES):
        monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
        found = collocations.collocations(docs.repartition(3), support=9, best=40).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(texts, 9, 40))


def test_rare_words_are_not_candidates_however_small_the_shards(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 50)
    texts = spark.createDataFrame([("en", f"often seen w{i}".encode()) for i in range(200)], "lang string, text binary")
    found = collocations.frequent_sequences(texts.repartition(4), 100, 1, 2)
    assert np.unpackbits(found).sum() == 3  # often, seen and both together


def test_products_beyond_64_bits(spark, monkeypatch):
    phrases = spark.createDataFrame([("en", "a", 10**13), ("en", "b", 10**13), ("en", "a b", 10**12)], "lang string, phrase string, f long")
    words = spark.createDataFrame([("en", 10**15 + 7)], "lang string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: (phrases, words))
    assert [r.score for r in collocations.collocations(phrases).collect()] == [1000 * 10**12 * (10**15 + 7) // 10**26]


def test_no_documents(spark, documents):
    assert collocations.collocations(documents.limit(0)).count() == 0
