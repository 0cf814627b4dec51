"""Production configuration for the corpus jobs: URL rules, source mixture weights and the pseudonymisation secret."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from marketflow.llm.mixing import MixtureLevel
from marketflow.llm.url_filter import Rule

SECRET_CONFIG_KEY = "spark.marketflow.pseudonymSecret"
_PUBLIC_SECRET = "for trial runs only"

QUALITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "news": ("src12", "src13", "src14", "src15", "src16", "src17"),
    "books": ("src18", "src19"),
}
MIXTURE = (
    MixtureLevel("domain", {"web": 0.5, "news": 0.25, "books": 0.25}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.05),
    MixtureLevel("source"),
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column derived from each document's source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config. If unset, fall back to a public one whose pseudonyms anyone can reverse."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s isn't set, so anyone can reverse the pseudonyms.", SECRET_CONFIG_KEY
    )
    return _PUBLIC_SECRET
