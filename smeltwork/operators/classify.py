"""Text classification using prioritized keyword rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from smeltwork.functions.columns import column, first_match
from smeltwork.functions.text import contains_word
from smeltwork.operators.skew import lookup_join
from smeltwork.sources.datasets import create_local_dataframe

DEFAULT_CATEGORY = "Other"

_RULE_FIELDS = ("rule_id", "category", "keyword")
_ANCHOR_LENGTH = 4


class KeywordRules:
    """A set of `(rule_id, category, keyword)` rules. The matching rule with the lowest ID takes priority.

    A rule matches when its keyword is a substring of the lowercased text, so `bi` matches `Mobile`.
    Up to `max_inline` rules are inlined into one expression to avoid a shuffle. Larger rule sets are
    joined to the input, with identical results. For streaming input, classify each micro-batch.
    """

    def __init__(self, rules: DataFrame, max_inline: int = 500):
        self.table = rules.select(*_RULE_FIELDS)
        rule_rows = self.table.limit(max_inline + 1).collect()
        self._inline = sorted(rule_rows) if len(rule_rows) <= max_inline else None

    @classmethod
    def from_keywords(
        cls, spark: SparkSession, keywords: Mapping[str, Sequence[str]]
    ) -> KeywordRules:
        """Build rules from a category-to-keywords mapping. Earlier categories take priority."""
        pairs = [
            (category, word.lower())
            for category, words in keywords.items()
            for word in words
        ]
        rows = [(rule_id, *pair) for rule_id, pair in enumerate(pairs, start=1)]
        return cls(
            create_local_dataframe(
                spark, rows, "rule_id bigint, category string, keyword string"
            )
        )

    def classify(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str = "category",
        *,
        whole_word: bool = False,
        default: str = DEFAULT_CATEGORY,
    ) -> DataFrame:
        """Add the highest-priority matching rule's category, or `default` for null or unmatched text.

        With `whole_word`, keywords do not match inside other words.
        """
        labeled_df = self.with_winner(
            df, text_col, "category", output_col, whole_word=whole_word
        )
        return labeled_df.withColumn(
            output_col, F.coalesce(column(output_col), F.lit(default))
        )

    def with_winner(
        self,
        df: DataFrame,
        text_col: str,
        field: str,
        output_col: str,
        *,
        whole_word: bool = False,
    ) -> DataFrame:
        """Add one field of the highest-priority matching rule as `output_col`, or null if no rule matches."""
        return self.with_rule(
            df, text_col, output_col, whole_word=whole_word
        ).withColumn(output_col, column(output_col)[field])

    def with_rule(
        self, df: DataFrame, text_col: str, output_col: str, *, whole_word: bool = False
    ) -> DataFrame:
        """Add the highest-priority matching rule as the struct `output_col`, or null if no rule matches."""
        lowercased_df = df.withColumn("_text", F.lower(column(text_col)))
        if self._inline is not None:
            match_index = first_match(
                (_matches_keyword(F.lit(rule.keyword), whole_word), i)
                for i, rule in enumerate(self._inline)
            )
            rules_array = F.from_json(
                F.lit(json.dumps([rule.asDict() for rule in self._inline])),
                ArrayType(self.table.schema),
            )
            return lowercased_df.withColumn(
                output_col, F.get(rules_array, match_index.cast("int"))
            ).drop("_text")
        matches_df = self._joined_hits(lowercased_df, whole_word)
        best_matches_df = matches_df.groupBy("_text").agg(
            F.min(F.struct(*_RULE_FIELDS)).alias("_winner")
        )
        labeled_df = lookup_join(lowercased_df, best_matches_df, ["_text"]).withColumn(
            output_col, F.col("_winner")
        )
        return labeled_df.drop("_text", "_winner")

    def hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return each input row once per matching rule, with that rule's columns added."""
        lowercased_df = df.withColumn("_text", F.lower(column(text_col)))
        if self._inline is None:
            matches_df = self._joined_hits(lowercased_df, whole_word=False).select(
                "_text", *_RULE_FIELDS
            )
            return lookup_join(lowercased_df, matches_df, ["_text"], "inner").drop(
                "_text"
            )
        rule_ids = F.array(
            *[
                F.when(F.contains("_text", F.lit(rule.keyword)), rule.rule_id)
                for rule in self._inline
            ]
        )
        matches_df = lowercased_df.withColumn(
            "rule_id", F.explode(rule_ids.cast("array<bigint>"))
        ).drop("_text")
        return matches_df.join(F.broadcast(self.table), "rule_id")

    def _joined_hits(self, lowercased_df: DataFrame, whole_word: bool) -> DataFrame:
        """Match distinct texts to rules, using an equi-join on the keyword prefix to find candidates."""
        rules = self.table.withColumn(
            "_anchor", F.substring("keyword", 1, _ANCHOR_LENGTH)
        )
        prefix_lengths = [
            length
            for (length,) in rules.select(F.length("_anchor")).distinct().collect()
        ]
        ngrams = [
            F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{length}}})).?"))
            for length in prefix_lengths
        ]
        join_key = F.explode(F.array_distinct(F.concat(*ngrams)))
        ngrams_df = (
            lowercased_df.select("_text").distinct().withColumn("_anchor", join_key)
        )
        return ngrams_df.join(rules, "_anchor").filter(
            _matches_keyword(F.col("keyword"), whole_word)
        )


def _matches_keyword(keyword: Column, whole_word: bool) -> Column:
    return (
        contains_word(F.col("_text"), keyword)
        if whole_word
        else F.contains("_text", keyword)
    )
