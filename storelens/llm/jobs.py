"""Corpus jobs of (spark, data_dir): each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (bpe, language_id, language_model, lexical_search, licenses, minhash_dedup, packing, piece_bpe,
                           quality_rules, site_text, spelling_variants, toxicity, vector_dedup)
from storelens.llm.common import id_remainder, read_corpus

TOXIC_FROM = 0.3    # least probability at which a document counts as toxic


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scored = language_model.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    return language_id.identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(read_corpus(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without the parts that its site repeats."""
    return site_text.extract_main_text(read_corpus(spark, data_dir, "pages"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, at a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training windows of 2048."""
    return packing.pack(read_corpus(spark, data_dir, "documents"), bpe.read_vocabulary("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe.encode_round_trip(read_corpus(spark, data_dir, "documents"), bpe.read_vocabulary("byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    model = toxicity.learn_from(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by four fifths or more."""
    return minhash_dedup.near_duplicates(read_corpus(spark, data_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.check_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept")])


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their more usual spelling."""
    return spelling_variants.group_spellings(read_corpus(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_bpe.encode_round_trip(read_corpus(spark, data_dir, "documents"), bpe.read_vocabulary("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(read_corpus(spark, data_dir, "documents"))
    return lexical_search.search(index, read_corpus(spark, data_dir, "benchmark"))
