"""The operators as jobs over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import alignment, articles, licenses, mixing, near_join, pieces, quality, repeats, topk, urls
from tickbars.llm.tables import read

#: Decisions made by people: the start of a URL, from its domain on, and what happens to it.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_model() -> str:
    """The byte-level BPE tokenizer in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return topk.nearest_of_sample(read(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    return quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every document in a mix of all sources."""
    return mixing.mix_order(read(spark, folder, "documents"), "doc_id", "source")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and the digest of the text decoded from them."""
    encoded = pieces.encode_texts(read(spark, folder, "documents"), piece_model())
    return pieces.decode_pieces(encoded, piece_model()).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by its URL."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and how many others it is a near copy of."""
    return near_join.near_classes(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    return repeats.kept_digests(read(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan(read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by weights learned from the pages that mark their articles."""
    pages = read(spark, folder, "pages")
    return articles.extract(pages, articles.learn_weights(pages))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    return alignment.align(read(spark, folder, "documents"), byte_model(), piece_model())
