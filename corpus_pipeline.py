"""Turning raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the other
corpus tables, and returns what the next stage works on.  All stages but the
last keep the columns of ``docs``.  Stages are meant to be written and read
again in between, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import jobs, line_dedup, packing, simhash_dedup, source_mix, toxicity
from touchline.llm.common import save


def _measured(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the text, which a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that score as toxic."""
    lexicon = jobs.toxicity_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(lexicon) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document holds."""
    return _measured(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return _measured(source_mix.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence, apart from its repeats, whole or cut."""
    return packing.pack(docs, cluster_col="doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table of ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
