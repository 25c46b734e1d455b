"""From raw documents to the tokens of a training mix, stage by stage.

Each stage takes the documents that the one before it kept and works on all of
them.  ``run`` stores every stage's result on shared storage before the next
one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_bpe import encode
from contrail.llm.quality_model import fit_quality_model, score_quality
from contrail.llm.queries import vocabulary
from contrail.llm.secret_scan import learn_formats, redact
from contrail.llm.simhash import drop_near_duplicates
from contrail.llm.source_mix import mix_sources
from contrail.llm.words import learnable, word_count
from contrail.session import new_work_path
from contrail.sources.tables import read_table

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = read_table(spark, tables_dir, "labels").where(learnable(F.col("doc_id")))
    return score_quality(docs, fit_quality_model(docs, labels)).where("predicted = 1").select(*DOCUMENT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4).select(*DOCUMENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return redact(docs, learn_formats(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document comes as often as the mix takes it, up to three times."""
    mixed = mix_sources(docs, word_count(F.col("text")), whole=True)
    return mixed.where("mix.slot is not null").select(*DOCUMENT)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, each token's place in the text, and the text that the ids decode to."""
    tokens = encode(docs.select(*DOCUMENT), vocabulary(), decoded=True)
    return tokens.select("doc_id", F.col("decoded").cast("string").alias("text"), "lang", "source", "n_chars", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "token_starts")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the last result is not stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_work_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
