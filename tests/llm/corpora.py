import os
import random
import re

import pytest
from pyspark.sql import types as T

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts, source="web"):
    """A documents table of the given texts; ids count from 0."""
    return spark.createDataFrame(
        [(i, t, "en", source, len(t) if t else 0) for i, t in enumerate(texts)], DOCUMENTS)


def prose(random_, n):
    """Made-up words in the manner of a sentence."""
    parts = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "eli"]
    return " ".join("".join(random_.choice(parts) for _ in range(random_.randint(1, 3))) for _ in range(n))


@pytest.fixture
def odd_texts():
    """Made-up texts that are null, empty, blank, repeated, tied, not ASCII, or long."""
    r = random.Random(3)
    long = prose(r, 12000)
    return [None, "", " ", "\n\t", "a", "a", "é 中文 ▁ 🎉\u0000 end", long, long + " end", prose(r, 60), "x" * 3000]


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
