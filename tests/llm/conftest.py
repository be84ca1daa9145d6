import os

import pytest

from tests.conftest import spark  # the same session for these tests


@pytest.fixture(scope="session")
def documents(spark):
    """A few made-up documents: null, empty, blank, repeated and long ones, with a column that results also use."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    texts = [None, "", " \n", "One two three four", "One two three four", "Ünïcode wörds ÄÖ <|endoftext|> 日本語 🙂", long]
    return spark.createDataFrame([(i, t, "en", "s", 7.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, score double")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
