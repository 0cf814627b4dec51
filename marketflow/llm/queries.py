"""Corpus jobs. Each applies one operator, with production parameters, to full tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketflow.llm import recipe
from marketflow.llm.corpus import is_held_out, read_documents, read_table
from marketflow.llm.decontamination import find_benchmark_overlap
from marketflow.llm.jaccard_join import similarity_classes
from marketflow.llm.language_id import identify_languages, train_language_model
from marketflow.llm.language_model import train_on_ids
from marketflow.llm.line_frequency import apply_quality_rules
from marketflow.llm.mixing import mix_sources
from marketflow.llm.pseudonyms import pseudonymise
from marketflow.llm.quality_classifier import score_quality, train_quality_model
from marketflow.llm.subwords import subword_ids
from marketflow.llm.unigram import count_words
from marketflow.llm.url_filter import classify_urls, derive_seed_hosts
from marketflow.llm.warc import read_archive, write_archive
from marketflow.operators.skew import broadcast_if_small
from marketflow.session import checkpoint, new_work_dir


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Write all pages to a seekable WARC archive, then read it back and return the record metadata."""
    archive_dir = output_dir or new_work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir, captured_at)
    return read_archive(spark, archive_dir).drop("payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labelled positives with 20% of documents held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "text"
    )
    train_docs = docs.where("NOT held_out")
    positive_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    model = train_quality_model(
        train_docs.join(broadcast_if_small(positive_ids), "doc_id", "left_semi"),
        train_docs,
    )
    predicted = (col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return (
        score_quality(docs, model)
        .drop("text")
        .withColumns({"predicted": predicted, "prior": lit(model.prior)})
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Score every document with a self-attention model and a word unigram model, both trained with a 10% holdout."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out(10, 0).alias("held_out"), "text"
    )
    unigrams = count_words(docs.where("NOT held_out"))
    encodings = {
        "ids": subword_ids(spark, "text", vocabulary_path),
        "words": unigrams.common_part("text"),
    }
    encoded = checkpoint(docs.withColumns(encodings).drop("text"))
    model = train_on_ids(encoded.where("NOT held_out").select("doc_id", "ids"))
    scored = unigrams.add_scores(
        encoded.withColumn("score", model.score(col("ids"))).drop("ids"), "words"
    )
    train_tokens = f"{unigrams.tokens}L AS train_tokens"
    return scored.selectExpr(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, budget: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample `budget` words (default: the corpus size) according to the target domain and language weights."""
    return mix_sources(
        recipe.with_domain(read_documents(spark, data_dir)),
        recipe.MIXTURE,
        budget,
        seed=seed,
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with keyed, format-preserving pseudonyms."""
    return pseudonymise(read_documents(spark, data_dir), recipe.pseudonym_secret(spark))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using five-word shingles and Jaccard >= 0.8."""
    return similarity_classes(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark."""
    overlap = find_benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_exprs = (
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return overlap.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to the host link graph."""
    return judge_pages(read_table(spark, data_dir, "pages"))


def judge_pages(pages: DataFrame) -> DataFrame:
    """Classify each page with the production URL rules, deriving seed hosts from the rules and blocked words."""
    seeds = derive_seed_hosts(pages, recipe.URL_RULES, recipe.BLOCKED_HOST_WORDS)
    classified = classify_urls(pages, seeds, recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the language spans of every document, training with a third of the documents held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out(3, 1))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, based on per-document counts and lines shared with other documents of the same source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


JOBS = (
    archive_pages,
    quality_scores,
    language_model_scores,
    source_mixture,
    pseudonymised_documents,
    near_duplicate_classes,
    benchmark_overlap,
    url_verdicts,
    document_languages,
    quality_rule_verdicts,
)
