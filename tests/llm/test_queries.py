"""Every column that the corpus queries return, against plain Python over a small made-up corpus."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from procurisk.llm import queries
from tests.llm.conftest import tokenizer


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of two languages, some with a benchmark passage, near copies, odd texts and a null."""
    draw = random.Random(11)
    vocabulary = {"en": "the of and house river stone walking quickly under bridge".split(),
                  "de": "der und das Haus Fluß Stein gehen schnell unter Brücke".split()}
    passage = "What is the boiling point of water at sea level in degrees"
    docs = []
    for i in range(120):
        lang = draw.choice(["en", "de"])
        text = " ".join(draw.choices(vocabulary[lang], k=draw.randrange(20, 60)))
        docs.append((i * 3, f"{text} {passage}, then {text}" if i % 10 == 0 else text, lang))
    docs += [(1, None, "en"), (2, "", "en"), (4, " \t", None), (5, "12 34", "de"), (7, docs[3][1], docs[3][2]),
             (8, docs[3][1] + " end", docs[3][2]), (10, "Ä🙂</s> <|endoftext|>\r\n x", "de")]
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, lang string, source string"),
        "labels": spark.createDataFrame([(d[0], int("river" in (d[1] or "")), i % 2) for i, d in enumerate(docs)],
                                        "doc_id long, toxic int, quality int"),
        "benchmark": spark.createDataFrame([("b2", passage), ("b10", passage.upper() + " Celsius"), ("c", "12  34"), ("d", None), ("e", "?")],
                                           "item_id string, text string"),
        "embeddings": spark.createDataFrame(
            [(i, [draw.choice([-0.5, 0.1, 0.25, 1.0]) for _ in range(3)]) for i in range(230)]
            + [(300, None), (400, [0.5, None, 1.0]), (500, [0.5, float("nan"), 1.0])], "vec_id long, embedding array<float>")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder), {i: text for i, text, _ in docs}


def test_token_digests(spark, corpus):
    folder, docs = corpus
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = queries.encode_decode_documents(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode(docs[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_stored_tokens(spark, corpus):
    folder, docs = corpus
    library, start, expected = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0, []
    for doc_id in sorted(docs):
        ids = [*library.encode(docs[doc_id] or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = queries.store_token_ids(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


def test_fingerprints_and_groups(spark, corpus):
    folder, docs = corpus
    prints = {}
    for doc_id, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    for _ in docs:
        smaller = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 3) for i in docs}
        if smaller == group:
            break
        group = smaller
    found = queries.near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, f"{prints[i]:016x}", group[i]) for i in sorted(docs)]
    assert group[7] == min(7, 9)


def test_contaminated_documents(spark, corpus):
    folder, docs = corpus
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = {}
    for item, text in items.items():
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    rows = queries.contaminated_documents(spark, folder).collect()
    assert len(rows) == len(docs) and sum(r.contaminated for r in rows) == 13
    for r in rows:
        words, hit, found = words_of(docs[r.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(found)))


def test_nearest_embeddings(spark, corpus):
    folder, _ = corpus
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int)
               for r in spark.read.parquet(f"{folder}/embeddings.parquet").filter("vec_id < 300").collect()}
    expected = []
    for query in (0, 100, 200):
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == expected


def test_predictions(spark, corpus):
    folder, docs = corpus
    languages = {r.doc_id: r for r in queries.identify_languages(spark, folder).collect()}
    toxic = {r.doc_id: r for r in queries.score_toxicity(spark, folder).collect()}
    graded = {r.doc_id: r for r in queries.score_quality(spark, folder).collect()}
    assert languages.keys() == toxic.keys() == graded.keys() == docs.keys()
    for doc_id, text in docs.items():
        lettered = any(c.isalpha() for c in text or "")
        assert (languages[doc_id].lang_pred == "und") == (not lettered)
        assert 0 <= languages[doc_id].score <= 1 and 0 <= toxic[doc_id].score <= 1
        assert toxic[doc_id].predicted == (toxic[doc_id].score >= 0.3)
        assert languages[doc_id].held_out == toxic[doc_id].held_out == graded[doc_id].held_out == held_out(doc_id)
    plain = [i for i in docs if i % 3 == 0 and i % 30]
    expected = {i: "de" if {"der", "und", "das", "Haus"} & set(docs[i].split()) else "en" for i in plain}
    assert {i: languages[i].lang_pred for i in plain} == expected
