"""Turns raw documents into a tokenised training mixture, in five stages.

Each stage takes the session, the documents the stage before it kept, and the
folder of stored tables, and returns what goes on.  All but the last return the
columns of ``documents``.  Every stage's result is written as Parquet and read
again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import simhash
from orderlens.llm.bpe import encode_texts
from orderlens.llm.columns import unused_name
from orderlens.llm.mixing import mix_sources, repeat_documents
from orderlens.llm.quality import score_quality, train_quality_model
from orderlens.llm.queries import LEAST_QUALITY, LEAST_TOXICITY, labelled, tokenizer_file
from orderlens.llm.toxicity import score_toxicity, train_toxicity_model
from orderlens.session import checkpoint_dir
from orderlens.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects.

    Null, empty and blank texts are judged like any other.
    """
    model = train_quality_model(read_table(spark, tables_dir, "documents"), labelled(spark, tables_dir, "quality"))
    text, score = unused_name(docs, "scored_text"), unused_name(docs, "score")
    scored = score_quality(docs.withColumn(text, docs["text"]), model, text, score)
    return scored.where(scored[score] >= LEAST_QUALITY).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on all labels, rejects.

    Null, empty and blank texts hold nothing toxic and stay.
    """
    model = train_toxicity_model(read_table(spark, tables_dir, "documents"), labelled(spark, tables_dir, "toxic"))
    text, score = unused_name(docs, "scored_text"), unused_name(docs, "score")
    scored = score_toxicity(docs.withColumn(text, docs["text"]), model, text, score)
    return scored.where(scored[score] < LEAST_TOXICITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Null, empty and blank texts are near-duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words for the mixture, whole documents, repeated where the share asks for it.

    Null, empty and blank texts have no words and are not taken.
    """
    return repeat_documents(mix_sources(docs, with_rows=True))


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace texts by their token ids; null, empty and blank ones have none."""
    return encode_texts(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_by_weight),
    ("BPE encoding", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results of the stages lie below the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
