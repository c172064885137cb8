"""Detect each file's licence from its own text, falling back to the nearest licence file in its directory tree.

A file's *notices* are the comment blocks and individual lines, anywhere in the file, that contain a licensing
keyword; the full text of a licence file is also a notice. Notices and templates are represented as sparse TF-IDF
vectors of unigrams and bigrams, and joined on term to compute cosine similarity. IDF weights come only from the
templates, and copyright holders and years are stripped, so a notice's score does not depend on the corpus.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.license_templates import PROPRIETARY, TEMPLATES
from smeltwork.llm.steps import stored, text_or_empty
from smeltwork.sources.datasets import create_local_dataframe
from smeltwork.sources.scratch import materialize

_LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|rights reserved|public domain|permission|redistribut|\bcc[ -]by|gpl"
)
_NOTICE_KEYWORD_PATTERN = rf"(?i)copyright|{_LICENSE_KEYWORD_PATTERN}"
_TERMS_START_PATTERN = (
    r"\b(?:all rights reserved|(?:licen[cs]ed|released|distributed) under|spdx-)"
)
# Matches a copyright marker with its years and holders. The holders end at the end of the line or sentence
# (the period after an initial does not count), or before a clause that states licence terms.
_COPYRIGHT_PATTERN = (
    r"(?i)(?:(?:copyright:?|\(c\))(?=\h*+(?:\(c\)|©|\d{4}))|©|(?-i:Copyright(?=\h++\p{Lu})))"
    r"(?:\(c\)|[©\d\h,–-])*+"
    rf"(?:(?:(?!{_LICENSE_KEYWORD_PATTERN}|{_TERMS_START_PATTERN}|\h-\h)(?:[^\n,;|(.]|\.(?!\s)|(?<=\b\p{{L}})\.)){{0,200}}+"
    rf"(?:[,;|(]|\h-\h|(?=\.\s|\n|\z|{_TERMS_START_PATTERN})))*+"
)
_COMMENT_BLOCK_PATTERN = r"(?md)/\*(?s:.*?)(?:\*/|\z)|<!--(?s:.*?)(?:-->|\z)|(?:^[ \t]*+(?:#|//|--|;|%).*+\n?+)++"
_CODE_SUFFIX_PATTERN = "(py|js|ts|go|rs|rb|java|php|c|h|cpp)"
_LICENSE_FILE_PATTERN = rf"(?i)^((un)?licen[cs]e|copying)([-_.](?!{_CODE_SUFFIX_PATTERN}\z)[^.]*(\.\d+)?)?(\.(txt|md|rst))?\z"
# Matches a word or a dotted version number.
_TOKEN_PATTERN = r"\d+\.\d+|[\p{L}\d]+"


@stored
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Detect the licence of each `(doc_id, repo, path, text)` row using `templates` of `(licence, text)`.

    A notice is assigned the licence of the most similar template if the similarity is at least `min_cosine`.
    If the full text of a licence file (`LICENSE`, `COPYING`, etc.) matches, that match takes precedence over
    licences mentioned on individual lines. Otherwise, the notice with the highest template overlap is used.
    A file with no match inherits from the recognised licence file in the nearest enclosing folder of the same
    `repo`. Ties are broken by the greatest licence name, then the greatest path.

    Returns `doc_id`, `repo`, `path`, `license`, `cosine`, `origin` (`own` or `inherited`) and `license_path`,
    the path of the file the licence was detected in. The last four are null if no licence is found.

    Produces one output row per input row, even for null or duplicate ids. A null text has no notices, a null
    `repo` is treated as a separate repository, and a null path is placed at the root. Other columns are ignored.
    """
    segments = F.filter(
        F.split(F.coalesce("path", F.lit("")), r"[/\\]"),
        lambda name: ~name.isin("", "."),
    )
    folders = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    is_license_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed_files = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            F.struct("repo", folders.alias("names")).alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_notices(text_or_empty(), is_license_file).alias("notices"),
        )
    )
    notices = parsed_files.select("file", "path", F.inline("notices"))
    notices = _strip_copyrights(notices).withColumn("notice", F.unhex(F.md5("text")))
    matches = materialize(
        _match_templates(
            notices.select("notice", "text").distinct(), templates, min_cosine
        )
    )
    is_named_license = (F.col("license") != PROPRIETARY).alias("named")
    candidate_match = F.struct(
        is_named_license, "whole", "overlap", "cosine", "license", "path"
    )
    best_matches = (
        notices.join(matches, "notice")
        .groupBy("file")
        .agg(F.max(candidate_match).alias("own"))
    )
    classified_files = materialize(
        parsed_files.drop("notices").join(best_matches, "file", "left")
    )

    resolved_match = F.coalesce("own", "inherited")
    return classified_files.join(
        materialize(_resolve_folder_licenses(classified_files)), "folder", "left"
    ).select(
        "doc_id",
        "folder.repo",
        "path",
        resolved_match["license"].alias("license"),
        resolved_match["cosine"].alias("cosine"),
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .alias("origin"),
        resolved_match["path"].alias("license_path"),
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract notices as `(text, whole)` structs, where `whole` flags the full text of a licence file."""
    passages = F.concat(
        F.split(text, "\n"),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_PATTERN), 0),
        F.array(F.when(is_license_file, text)),
    )
    notices = F.transform(
        F.array_distinct(
            F.filter(passages, lambda passage: passage.rlike(_NOTICE_KEYWORD_PATTERN))
        ),
        lambda notice: F.struct(
            notice.alias("text"), (is_license_file & (notice == text)).alias("whole")
        ),
    )
    return F.when(text.rlike(_NOTICE_KEYWORD_PATTERN), notices)


def _strip_copyrights(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.regexp_replace("text", _COPYRIGHT_PATTERN, " "))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled `frequency` of each unigram and bigram in each text."""
    words = F.col("words")
    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return (
        texts.select(
            *keys,
            F.regexp_extract_all(normalized_text, F.lit(_TOKEN_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the `license`, `cosine` and `overlap` of the best template for each `notice` that has a match.

    IDF is computed over the templates, and an out-of-vocabulary term gets the same IDF as a term that occurs
    in one template. Scores are rounded so that floating-point summation order does not affect tie-breaking.
    """
    templates_df = create_local_dataframe(
        notices.sparkSession,
        [(template_id, *template) for template_id, template in enumerate(templates)],
        "template int, license string, text string",
    )
    notice_tf = _compute_term_frequencies(notices, "notice")
    template_tf = materialize(
        _compute_term_frequencies(
            _strip_copyrights(templates_df), "template", "license"
        )
    )
    max_idf = math.log(len(templates) + 1)
    idf = template_tf.groupBy("term").agg(
        (max_idf - F.log(F.count("*"))).alias("rarity")
    )

    def compute_tfidf(
        term_frequencies: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        weights = materialize(
            term_frequencies.join(F.broadcast(idf), "term", "left")
            .withColumn(
                f"{key}_weight",
                F.col("frequency") * F.coalesce("rarity", F.lit(max_idf)),
            )
            .drop("frequency", "rarity")
        )
        return weights, weights.groupBy(key).agg(
            F.sqrt(F.sum(F.col(f"{key}_weight") ** 2)).alias(f"{key}_norm")
        )

    notice_weights, notice_norms = compute_tfidf(notice_tf, "notice")
    template_weights, template_norms = compute_tfidf(template_tf, "template")
    overlap = F.sum(
        F.col("notice_weight") * F.col("template_weight") / F.col("template_norm")
    )
    cosine = F.round(F.col("overlap") / F.col("notice_norm"), 9)
    return (
        notice_weights.join(
            F.broadcast(template_weights.join(template_norms, "template")), "term"
        )
        .groupBy("notice", "template", "license")
        .agg(overlap.alias("overlap"))
        .join(notice_norms, "notice")
        .filter(cosine >= min_cosine)
        .groupBy("notice")
        .agg(
            F.max(
                F.struct(
                    cosine.alias("cosine"),
                    "license",
                    F.round("overlap", 6).alias("overlap"),
                )
            ).alias("best")
        )
        .select("notice", "best.*")
    )


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Resolve each `folder` to the match of its own licence file, falling back to the nearest ancestor's."""
    folder_licenses = (
        files.filter(F.col("is_license_file") & F.isnotnull("own"))
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max("own").alias("grant"))
    )
    depth = F.col("depth")
    return (
        files.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folder.names"))))
        .withColumn(
            "ancestor",
            F.struct(
                F.col("folder.repo").alias("repo"),
                F.slice("folder.names", 1, depth).alias("names"),
            ),
        )
        .join(materialize(folder_licenses), "ancestor")
        .groupBy("folder")
        .agg(F.max_by("grant", depth).alias("inherited"))
    )
