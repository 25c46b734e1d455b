"""The operators applied to a folder of corpus tables with production settings.

Each function takes ``(spark, tables_dir)`` and works on every row of its table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_bpe import decode, encode, read_vocabulary
from contrail.llm.language import fit_language_model, predict_language
from contrail.llm.main_text import extract_main_text
from contrail.llm.passages import repeated_passages
from contrail.llm.quality_model import fit_quality_model, score_quality
from contrail.llm.quality_rules import judge
from contrail.llm.repeated_bytes import drop_repeated_bytes
from contrail.llm.secret_scan import learn_formats, scan_secrets
from contrail.llm.simhash import simhash_groups
from contrail.llm.source_mix import mix_sources, words_taken
from contrail.llm.vector_dedup import vector_groups
from contrail.llm.whitening import fit_whitening, whiten
from contrail.llm.words import held_out, learnable, word_count
from contrail.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base check and rule verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").where(learnable(F.col("doc_id")))
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, against its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return words_taken(mix_sources(docs, F.col("words")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(learnable(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle=4, radius=4)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, learn_formats(docs))
    fixed = lambda s: s["kind"] != "format"
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", fixed)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the paragraphs that repeat across documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids, of the text they decode to and of each token's place in it."""
    definition = vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, definition, packed=True), definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("token_starts", 256).alias("starts_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all distinct ones, scaled to unit variance: a row a component."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = whiten(rows, fit_whitening(rows, components=16)).select("vec_id", "whitening", F.explode("whitening.components").alias("c"))
    return found.select(
        "vec_id", F.col("c.component").cast("int").alias("component"), "whitening.n", "whitening.deviation", "c.whitened", "c.explained", "whitening.identity_error"
    )


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier ones have."""
    found = drop_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
