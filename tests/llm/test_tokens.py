"""Encoding against the tokenizers library, and exact round trips of the token store."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procurisk.llm import bpe, token_store

from .conftest import tokenizer


def odd_texts() -> list[str]:
    """Made-up texts of mixed scripts, white space and special tokens."""
    draw = random.Random(5)
    alphabet = [*"abcXYZ019'.,!  \n\t\x1c", "é", "ß", "Σ", "İ", "\u0301", "日", "🙂", "\u3000", "<|endoftext|>", "'s"]
    return ["", " ", "<|endoftext|>a"] + ["".join(draw.choices(alphabet, k=40)) for _ in range(400)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_and_texts_as_the_library(name):
    spec = open(tokenizer(name)).read()
    library, own = Tokenizer.from_str(spec), bpe.BpeCodec(spec)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_known_pieces_give_the_same_ids():
    spec = open(tokenizer("byte_bpe_50k.json")).read()
    library, own = Tokenizer.from_str(spec), token_store.PieceEncoder(spec)
    draw = random.Random(6)
    parts = ["a", "B", "é", "²", " ", " ", "\n", ".", ",,", "'s", "\t", "\0", "\u0301", "<|endoftext|>", "|>", "日"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(5000)]
    for start in range(0, len(texts), 50):
        some = texts[start:start + 50]
        for text, ids in zip(some, own.encode([t.encode() for t in some]), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_texts_without_blanks_are_not_remembered():
    word, byte = (open(tokenizer(name)).read() for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    draw, codec, encoder = random.Random(7), bpe.BpeCodec(word), token_store.PieceEncoder(byte)
    for _ in range(40):
        text = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(3000))
        assert len(codec.encode(text)) and len(encoder.encode([text.encode()])[0])
    assert codec.held == encoder.held == 0


def test_documents_encode_whole(spark, documents):
    path = tokenizer("word_bpe_49k.json")
    rows = documents.withColumn("ids", bpe.encode(F.col("text"), path)).withColumn("back", bpe.decode(F.col("ids"), path)).collect()
    library = Tokenizer.from_file(path)
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == library.decode(r.ids, skip_special_tokens=False)


def test_packing_round_trip():
    draw = np.random.default_rng(3)
    cases = [[], [0], [2**64 - 1, 0, 2**60, 2**60 - 1], [1] * 500, [0] * 61 + [2**63]]
    cases += [draw.integers(0, 2**62, 300) >> int(draw.integers(0, 62)) for _ in range(50)]
    for values in cases:
        values = np.array(values, np.uint64)
        assert (token_store.unpack(token_store.pack(values), len(values)) == values).all()


def test_store_round_trip(spark, documents, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    token_store.write_tokens(documents.repartition(3), str(tmp_path / "ids"), path, end_id=0)
    found = token_store.read_tokens(spark.read.parquet(str(tmp_path / "ids"))).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for doc, row in zip(documents.orderBy("doc_id").collect(), found, strict=True):
        assert row.tokens == [*library.encode(doc.text or "", add_special_tokens=False).ids, 0] and row.start == start
        start += len(row.tokens)


def test_empty_store(spark, documents, tmp_path):
    token_store.write_tokens(documents.limit(0), str(tmp_path / "none"), tokenizer("byte_bpe_50k.json"))
    blocks = spark.read.schema(token_store.BLOCKS).parquet(str(tmp_path / "none"))
    assert token_store.read_tokens(blocks).count() == 0
