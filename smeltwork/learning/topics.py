"""Discover candidate categories among notes that match no keyword rule.

Clustering the notes directly would group them by boilerplate, so this module clusters phrases instead:

1. Find the title bigrams that recur across sites, mostly in unclassified notes.
2. Find the words that are overrepresented in each phrase's descriptions. Over many notes,
   the boilerplate cancels out.
3. Cluster the phrases by those words with one step of label propagation. Each cluster is a topic, and its
   phrases can be used as keywords for a new rule.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.functions.numbers import percentage
from smeltwork.functions.stages import STAGE_WORDS
from smeltwork.functions.text import words
from smeltwork.operators.classify import KeywordRules
from smeltwork.operators.cleanse import union_batches
from smeltwork.operators.dedup import dedup_latest
from smeltwork.operators.metrics import row_counts
from smeltwork.operators.ordering import with_global_row_number
from smeltwork.operators.ranking import top_n_per_group
from smeltwork.sources.scratch import materialize

# A word is distinctive for a phrase when its count exceeds the expected count by this many standard deviations.
_MIN_KEYWORD_Z_SCORE = 2.0
_MAX_DISPLAY_KEYWORDS = 20


@dataclass(frozen=True)
class Topics:
    """One summary row per topic, plus the topic `label` and matched `phrase` for each assigned note."""

    topics: DataFrame
    notes: DataFrame


def discover_topics(
    notes: DataFrame, rules: KeywordRules, min_notes: int = 5, min_sites: int = 2
) -> Topics:
    """Cluster the unclassified notes into topics. The number of topics is determined by the data.

    A phrase must appear in the titles of at least `min_notes` unclassified notes across `min_sites` sites.

    Each topic has a `topic_id` ordered by size, a `label`, its most frequent phrases as `keywords`, counts of
    `notes` and `sites`, its `share_pct` of the unclassified notes and an `example_title`. A final row with a
    null label covers the unassigned notes, so the shares sum to 100.
    """
    df = rules.with_winner(
        notes.select("note_id", "site_id", "title").distinct(),
        "title",
        "rule_id",
        "winner",
    )
    df = materialize(
        df.withColumns(
            {
                "is_other": F.isnull("winner"),
                "phrases": _extract_bigrams(F.col("title")),
            }
        )
    )
    total_count, unclassified_count = df.agg(
        F.count("*"), F.count_if("is_other")
    ).first()

    note_phrases = df.select(
        "note_id", "site_id", "title", "is_other", F.explode("phrases").alias("phrase")
    )
    min_other_share = (1 + unclassified_count / max(total_count, 1)) / 2
    frequent_phrases = _find_frequent_phrases(
        note_phrases, min_notes, min_sites, min_other_share
    )
    candidates = note_phrases.filter("is_other").join(frequent_phrases, "phrase")
    assigned = materialize(dedup_latest(candidates, ["note_id"], ["support", "phrase"]))

    descriptions = assigned.join(
        notes.select("note_id", "description").distinct(), "note_id"
    )
    labels = materialize(
        _assign_phrase_labels(materialize(_find_distinctive_words(descriptions)))
    )
    assigned = assigned.join(labels, "phrase", "left").withColumn(
        "label", F.coalesce("label", "phrase")
    )
    unassigned = (
        df.filter("is_other")
        .join(assigned, "note_id", "left_anti")
        .select("note_id", "site_id", "title")
    )
    topics = _summarize_topics(
        materialize(union_batches(assigned, unassigned)), unclassified_count
    )
    return Topics(topics, assigned.select("note_id", "label", "phrase"))


def _extract_bigrams(title: Column) -> Column:
    """Return the distinct bigrams that contain no stop words or release stage words."""
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *STAGE_WORDS]
    bigrams = F.regexp_extract_all(
        F.lower(title), F.lit(r"(?<![\p{L}-])(?=(\p{L}[\p{L}-]*+ \p{L}[\p{L}-]*+))")
    )

    def has_no_stop_words(bigram: Column) -> Column:
        first, second = (F.substring_index(bigram, " ", index) for index in (1, -1))
        return ~first.isin(stop_words) & ~second.isin(stop_words)

    return F.array_distinct(F.filter(bigrams, has_no_stop_words))


def _find_frequent_phrases(
    phrases: DataFrame, min_notes: int, min_sites: int, min_other_share: float
) -> DataFrame:
    """Return frequent phrases found mostly in unclassified notes, with the count of those notes as `support`."""
    support = F.col("support")
    per_site = phrases.groupBy("phrase", "site_id").agg(
        F.count("*").alias("n"), F.count_if("is_other").alias("other")
    )
    counts = per_site.groupBy("phrase").agg(
        F.sum("n").alias("n"),
        F.sum("other").alias("support"),
        F.count_if(F.col("other") > 0).alias("sites"),
    )
    is_frequent = (
        (support >= min_notes)
        & (F.col("sites") >= min_sites)
        & (support >= min_other_share * F.col("n"))
    )
    return materialize(counts.filter(is_frequent).select("phrase", support))


def _find_distinctive_words(descriptions: DataFrame) -> DataFrame:
    """Return the overrepresented words for each phrase, with the z-score of their counts as `excess`."""
    word = F.explode(F.array_distinct(words(F.col("description"))))
    counts = materialize(
        row_counts(descriptions.withColumn("word", word), ["phrase", "support", "word"])
    )
    expected = F.col("of_phrase") * (F.col("of_word") / counts.agg(F.sum("n")).scalar())
    return (
        counts.join(
            materialize(counts.groupBy("phrase").agg(F.sum("n").alias("of_phrase"))),
            "phrase",
        )
        .join(
            materialize(counts.groupBy("word").agg(F.sum("n").alias("of_word"))), "word"
        )
        .withColumn("excess", (F.col("n") - expected) / F.sqrt(expected + 1))
        .filter(F.col("excess") >= _MIN_KEYWORD_Z_SCORE)
    )


def _assign_phrase_labels(word_scores: DataFrame) -> DataFrame:
    """Label each word with its highest-support phrase, then each phrase by a z-score-weighted vote of its words."""
    labels = materialize(
        word_scores.groupBy("word").agg(
            F.max(F.struct("support", "phrase"))["phrase"].alias("label")
        )
    )
    votes = (
        word_scores.join(labels, "word")
        .groupBy("phrase", "label")
        .agg(F.sum("excess").alias("votes"))
    )
    return dedup_latest(votes, ["phrase"], ["votes"]).drop("votes")


def _summarize_topics(assignments: DataFrame, unclassified_count: int) -> DataFrame:
    phrases = assignments.select("label", "support", "phrase").dropna().distinct()
    top_phrases = top_n_per_group(
        phrases, ["label"], [F.desc("support"), "phrase"], _MAX_DISPLAY_KEYWORDS
    )
    sorted_phrases = F.sort_array(F.collect_list(F.struct("rank", "phrase")))["phrase"]
    keywords = top_phrases.groupBy("label").agg(
        F.array_join(sorted_phrases, ", ").alias("keywords")
    )
    topics = assignments.groupBy("label").agg(
        F.count("*").alias("notes"),
        F.count_distinct("site_id").alias("sites"),
        percentage(F.count("*"), F.lit(unclassified_count), scale=None).alias(
            "share_pct"
        ),
        F.max(F.struct("support", -F.length("title"), "title"))["title"].alias(
            "example_title"
        ),
    )
    order_by = [F.isnull("label"), F.desc("notes"), "label"]
    numbered = with_global_row_number(
        keywords.join(topics, "label", "right"), order_by, "topic_id"
    )
    return numbered.select("topic_id", *numbered.columns[:-1])
