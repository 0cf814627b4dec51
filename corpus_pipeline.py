"""Five-stage pipeline that turns raw documents into a training mixture, checkpointing after each stage.

Each stage takes a Spark session, the previous stage's output, and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from marketflow.llm import recipe
from marketflow.llm.corpus import read_documents, read_table
from marketflow.llm.decontamination import remove_contaminated_documents
from marketflow.llm.jaccard_join import drop_near_duplicates
from marketflow.llm.line_frequency import apply_quality_rules
from marketflow.llm.mixing import mix_sources
from marketflow.llm.pseudonyms import pseudonymise
from marketflow.operators.frames import with_columns
from marketflow.session import checkpoint

# Input columns of every stage, and output columns of every stage except the last.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop texts that are null, short, repetitive or lose too much content."""
    valid_docs = apply_quality_rules(docs.select(*COLUMNS)).where("kept")
    n_chars = "IF(n_removed_lines > 0, length(clean_text), n_chars)"
    return with_columns(valid_docs, text="clean_text", n_chars=n_chars).select(*COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Null and empty texts are always kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Other documents are unchanged."""
    return remove_contaminated_documents(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with pseudonyms, preserving all rows and text lengths."""
    return pseudonymise(docs.select(*COLUMNS), recipe.pseudonym_secret(spark)).select(
        *COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target mixture weights, using the input's total word count as the budget.

    Returns one row each time a document is sampled. Empty documents are excluded.
    """
    return mix_sources(recipe.with_domain(docs.select(*COLUMNS)), recipe.MIXTURE)


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
