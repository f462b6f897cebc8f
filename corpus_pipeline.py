"""Prepare a corpus for training: reject poor texts, drop copies, cut repeats, mix sources, encode.

``STAGES`` lists the steps. Each takes the documents that the one before kept,
with the same columns, and the folder of the corpus tables. The mix adds
``slot``: reading files gives rows in any order, ascending slots give the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.config import fresh_dir
from tickbars.llm import jobs, mixing, near_join, pieces, quality, repeats
from tickbars.llm.tables import read


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, read(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_join.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; those with nothing left go."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``slot`` in the mix."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of each document with its id, source and ``slot``; ascending slots give the mix."""
    return pieces.encode_texts(docs, jobs.piece_model(), keep=("doc_id", "source", "slot"))


STAGES = [("quality", keep_good), ("near copies", keep_one_of_each), ("repeats", cut_repeats),
          ("mix", mix_sources), ("pieces", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = read(spark, folder, "documents")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
