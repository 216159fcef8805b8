"""The operators applied to whole tables of a data folder: jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import (
    decontamination,
    importance_sampling,
    language_spans,
    merkle_manifest,
    page_text,
    pitman_yor,
    poisson_mixing,
    sequence_packing,
    signature_join,
    source_divergence,
    span_dedup,
    token_store,
    winnowing,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: doc_id, n_shingles, component_id."""
    return signature_join.near_duplicate_classes(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, word, n_words."""
    return decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality filter keeps: doc_id and score."""
    kept = importance_sampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return kept.select("doc_id", "score")


def token_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the token store: doc_id, start, n_tokens, ids_crc32, occurrence."""
    return token_store.stored_summaries(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less: the columns of documents."""
    return poisson_mixing.mix_sources(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of their edited texts, with their likeness."""
    return winnowing.edit_likeness(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages: doc_id, held_out, lang_pred, score, spans; a quarter of the ids teach nothing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents")
    found = language_spans.main_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that occurred before: doc_id, text, n_sentences, n_removed."""
    return span_dedup.without_repeated_spans(table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of web pages: page_id, url, text, n_chars."""
    return page_text.page_texts(table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that a tenth of the ids, the held-out ones, don't teach."""
    scores = pitman_yor.score_texts(table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 10 <> 0")
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *names)


def tampering_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the manifest notices one more in n_chars, in a seventh of the documents, each altered alone."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    more = {"n_chars": F.col("n_chars").cast("long") + 1}
    found = merkle_manifest.manifest(table(spark, data_dir, "documents"), changes=more, changed=altered)
    neighbours = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(neighbours, 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of sources differ, by language: lang, source, part, item, value, rank."""
    return source_divergence.divergence(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in training sequences of 1,024 ids: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return sequence_packing.packed(table(spark, data_dir, "documents"))
