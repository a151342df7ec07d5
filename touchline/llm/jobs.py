"""Jobs over a folder of corpus tables, each taking ``(spark, folder)``.

Each applies one operator to a whole table and returns its full result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (fill_in_middle, importance_sample, language_model, line_dedup, nearest_neighbours, packing,
                           personal_data, secrets, simhash_dedup, source_mix, token_counts, vector_dedup)
from touchline.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, toxicity_score


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id", folds: int = 4) -> Column:
    """True for the one in ``folds`` documents that nothing is learned from; false for NULL ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 2, F.lit(False))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon learned from the labelled documents that are not held out."""
    return learn_lexicon(docs, labels.where(~held_out()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines dropped because an earlier document holds them."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, _table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def source_mix_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, so that sources reach their target shares."""
    return source_mix.mix_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, near copies apart."""
    # Rows that repeat an id with another text, or have none, are told apart by their text.
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("version"))
    clusters = (simhash_dedup.near_duplicates(docs, "version").groupBy("version")
                .agg(F.min("component_id").alias("cluster")))
    return packing.pack(docs.join(clusters, "version", "left"), cluster_col="cluster")


def token_totals(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under a public vocabulary, by default one in ``TOKENIZER_DIR``."""
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a model_file, or the folder of public tokenizers in TOKENIZER_DIR")
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, folder, "documents"), token_counts.read_pieces(model_file),
                                     Path(model_file).read_bytes())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_report(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, within their labels."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec") % 20 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    docs, aside = _table(spark, folder, "documents"), held_out(folds=7)
    scores = language_model.score(docs, ~aside)
    return scores.withColumn("held_out", aside)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, as digests of the output and the restored text."""
    return fill_in_middle.rearrangement_report(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts, and every document's weight."""
    return importance_sample.importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys found in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))
