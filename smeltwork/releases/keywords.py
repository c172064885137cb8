"""Audit existing keyword rules and suggest new keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.stages import STAGE_WORDS
from smeltwork.functions.text import contains_word, words
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import filter_without_pushdown
from smeltwork.operators.metrics import row_counts
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.scratch import materialize


def audit_rules(notes: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count each rule's matches, winning matches, matches overridden by another category, and substring-only wins."""
    titles = notes.select("note_id", "title").distinct()
    titles = rules.classify(
        rules.with_winner(titles, "title", "rule_id", "winner"), "title", "won_by"
    )
    is_winning_rule = F.col("rule_id") == F.col("winner")
    match_counts = (
        rules.hits(titles, "title")
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_winning_rule).alias("wins"),
            F.count_if(F.col("category") != F.col("won_by")).alias("overruled"),
            F.count_if(
                is_winning_rule & ~contains_word(F.lower("title"), F.col("keyword"))
            ).alias("inside_word_wins"),
        )
    )
    return rules.table.join(match_counts, "rule_id", "left").fillna(0)


def suggest_keywords(
    notes: DataFrame,
    rules: KeywordRules,
    max_keywords: int = 10,
    min_word_length: int = 5,
) -> DataFrame:
    """Suggest new keywords, each covering the most notes that are still unmatched.

    Uses greedy set cover. Notes are grouped by word set and materialized once; each iteration then
    runs one aggregation over that table and collects only the top word to the driver.
    """
    titles = rules.with_winner(
        notes.select("note_id", "title").distinct(), "title", "rule_id", "winner"
    )
    candidate_words = F.array_except(
        words(F.col("title"), f"[a-z]{{{min_word_length},}}"), F.lit(list(STAGE_WORDS))
    )
    unmatched = filter_without_pushdown(
        titles, F.isnull("winner") & F.isnotnull("title")
    )
    uncovered = materialize(
        row_counts(
            unmatched.select(F.sort_array(candidate_words).alias("words")), ["words"]
        )
    )

    uncovered_count = uncovered.agg(F.sum("n")).first()[0]
    suggestions = []
    for round_no in range(1, max_keywords + 1):
        coverage = (
            uncovered.select(F.explode("words").alias("word"), "n")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        top_candidate = coverage.orderBy(F.desc("n"), "word").first()
        if top_candidate is None:
            break
        uncovered_count -= top_candidate.n
        suggestions.append(
            (round_no, top_candidate.word, top_candidate.n, uncovered_count)
        )
        uncovered = uncovered.filter(~F.array_contains("words", top_candidate.word))
    schema = "round_no int, word string, notes_covered bigint, notes_left bigint"
    return create_local_dataframe(notes.sparkSession, suggestions, schema)
