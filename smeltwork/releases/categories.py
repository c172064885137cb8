"""Load keyword classification rules from a stored table or the built-in defaults."""

from pyspark.sql import SparkSession

from smeltwork.operators.classify import KeywordRules
from smeltwork.sources.datasets import load

# Title keywords for each data platform product area. Earlier entries take precedence.
DEFAULT_KEYWORDS = {
    "AI & Agents": ("agent", "model serving"),
    "Data Engineering": ("pipeline", "ingest", "cdc", "change data", "flow"),
    "Governance & Sharing": (
        "abac",
        "governance",
        "sharing",
        "policy",
        "secret",
        "classification",
        "lineage",
    ),
    "OLTP": ("postgres",),
    "BI & Analytics": ("dashboard", "visualization", "metric view", "bi"),
    "Compute & Runtime": (
        "runtime",
        "compute",
        "serverless",
        "gpu",
        "environment",
        "git folder",
        "performance mode",
    ),
    "SQL & Functions": (
        "sql function",
        "arrow",
        "counter",
        "time_bucket",
        "window measure",
    ),
    "Apps & Platform": ("apps", "telemetry", "session restore", "web terminal"),
}


def default_rules(spark: SparkSession) -> KeywordRules:
    """Return the built-in keyword rules, used when the caller supplies none."""
    return KeywordRules.from_keywords(spark, DEFAULT_KEYWORDS)


def load_rules(spark: SparkSession, data_dir: str) -> KeywordRules:
    """Load keyword rules from the `category_rules` table in `data_dir`."""
    return KeywordRules(load(spark, data_dir, "category_rules"))
