"""From raw documents to packed training sequences, as stages that can run one at a time.

Each stage is a function of (spark, docs, folder of the source tables). ``run``
writes what a stage returns to the shared folder and gives it to the next, so a
lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorcast.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from sensorcast.llm.stored import store
from sensorcast.session import read_table

#: Passages of at least so many bytes are cut where they repeat. Fifty words of running text take some 300.
PASSAGE_BYTES = 256


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality model rejects. It learns from the labelled documents of the source."""
    return quality.good_documents(docs, read_table(spark, source, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that still occur more than once; every document stays."""
    return repeated_passages.without_repeats(docs, PASSAGE_BYTES)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    return decontamination.without_benchmark(docs, read_table(spark, source, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source``; returns the packed sequences."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, source), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source)
