"""Each corpus operator applied to a folder of stored tables.

The folder holds one Parquet dataset per table: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import decode_ids, encode_texts
from orderlens.llm.divergence import source_divergences
from orderlens.llm.filter_audit import TEXT_FILTERS, filter_interactions, mask_cells, text_failures
from orderlens.llm.hyper_min_hash import similar_documents
from orderlens.llm.language_model import cross_entropy_difference
from orderlens.llm.mixing import mix_sources
from orderlens.llm.nearest import nearest_vectors
from orderlens.llm.quality import score_quality, train_quality_model
from orderlens.llm.simhash import near_duplicate_groups
from orderlens.llm.token_store import read_token_store, write_token_store
from orderlens.llm.toxicity import score_toxicity, train_toxicity_model
from orderlens.llm.url_rules import judge_urls
from orderlens.session import checkpoint_dir
from orderlens.tables import read_table

END_OF_DOCUMENT = 2
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.7

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored for likeness to the documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = labelled(spark, tables_dir, "quality").where("label = 1").select("doc_id")
    return cross_entropy_difference(docs, good)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture with source weights 1, 2, 3, repeating, takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def in_fold(folds: int, fold: int):
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """Labelled documents as ``doc_id`` and ``label``."""
    return read_table(spark, tables_dir, "labels").select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, labelled(spark, tables_dir, "quality").where(~in_fold(5, 0)))
    scored = score_quality(docs, model)
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, labelled(spark, tables_dir, "toxic").where(~in_fold(3, 1)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict for every page by the URL rules above."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back by id, and give place, length and checksum of each."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    write_token_store(docs, tokenizer_file(), folder, END_OF_DOCUMENT)
    found = read_token_store(spark, folder, docs)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of ids and decoded text."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file())
    decoded = decode_ids(encoded, tokenizer_file())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can be applied."""
    failures = text_failures(read_table(spark, tables_dir, "documents"))
    return filter_interactions(mask_cells(failures, read_table(spark, tables_dir, "labels")), "".join(TEXT_FILTERS))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from the others' in its language, and its most typical terms."""
    return source_divergences(read_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
