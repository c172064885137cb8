"""Mix data sources according to a curriculum, with weights that vary over training.

The integral of a source's weight over training time is its demand for words. The full integral determines the
source's word budget, and the integral up to a given time is the number of words scheduled by then. Inverting it
assigns each document a scheduled time, and sorting by that time gives the training order.

Uses only built-in Spark expressions, and no step processes an entire source in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltwork.llm.steps import WORD_PATTERN, dedup_by_id, stored, text_or_empty
from smeltwork.operators.ordering import with_global_row_number, with_running_total
from smeltwork.sources.scratch import materialize


def assign_round_robin_schedules(
    docs: DataFrame, patterns: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign weight `patterns` round-robin to the sources in `docs`, sorted by code point with nulls last."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    choices = F.array(*[F.lit(list(map(float, pattern))) for pattern in patterns])
    return numbered.select(
        "source",
        choices[((F.col("number") - 1) % len(patterns)).cast("int")].alias("weights"),
    )


@stored
def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    total_words: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each `(doc_id, source, text)` document is sampled during training.

    `schedules` maps each `source` to an array of `weights` at evenly spaced times from the start to the end of
    training, linearly interpolated in between. The `total_words` budget (by default the corpus word count) is
    split across sources by mean weight. Each source is capped at `max_epochs` times its size: the excess is
    redistributed, and a capped source keeps the shape of its schedule. Documents are sampled whole, in the same
    shuffled order every epoch, so each source meets its target to within half a document.

    Returns one row per document with `doc_id`, `source`, `size` in words, the source's `source_size` and `target`,
    and `moments`, the scheduled time between 0 and 1 of each occurrence of the document.

    A null source is treated like any other. Missing schedules and null or negative weights count as weight 0;
    if a source has several schedules, the greatest is used. Null texts and texts with no words are never sampled.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("key")
    sizes = materialize(
        dedup_by_id(docs.select("doc_id", "text", "source")).select(
            "doc_id", source_key, word_count.alias("size")
        )
    )
    targets = _compute_source_targets(
        sizes,
        schedules.groupBy(source_key).agg(F.max("weights").alias("weights")),
        total_words,
        max_epochs,
    )

    random_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    running_totals = materialize(
        with_running_total(sizes, ["key"], random_order, F.col("size"), "reached")
    )
    midpoint = F.col("reached") - F.col("size") / 2
    target = F.col("target")
    source_size = F.col("source_size")
    num_epochs = (
        F.when(F.col("size") > 0, F.ceil((target - midpoint) / source_size))
        .otherwise(0)
        .cast("int")
    )
    scheduled_times = F.transform(
        F.array_repeat(midpoint, num_epochs),
        lambda offset, epoch: _time_at_demand_share(
            (offset + epoch * source_size) / target
        ),
    )
    return running_totals.join(targets, "key").select(
        "doc_id",
        "key.source",
        "size",
        source_size,
        target,
        scheduled_times.alias("moments"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode `plan` to one row per document occurrence, with `doc_id`, `size`, `epoch`, `moment` and `position`.

    Positions are consecutive and start at 1.
    """
    occurrences = plan.select(
        "doc_id", "size", F.posexplode("moments").alias("epoch", "moment")
    )
    return with_global_row_number(
        occurrences, ["moment", "doc_id", "epoch"], "position"
    )


def mix_documents(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` sampled by `plan_curriculum`, including repeats, sorted by a new `position` column."""
    positions = build_training_order(
        plan_curriculum(docs, schedules, **options)
    ).select("doc_id", "position")
    return (
        dedup_by_id(docs.drop("position")).join(positions, "doc_id").orderBy("position")
    )


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, total_words: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count, its `weights`, and their cumulative integral as `demand`."""
    clamped = F.transform(
        "weights",
        lambda weight: F.greatest(
            F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0)
        ),
    )
    weights = F.when(F.size(clamped) > 1, clamped).otherwise(
        F.array_repeat(F.coalesce(F.get(clamped, 0), F.lit(0.0)), 2)
    )
    sources = materialize(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "key", "left")
        .withColumn("weights", weights)
        .withColumn("demand", _cumulative_integral(F.col("weights")))
    )
    mean_weight = F.element_at("demand", -1) / (F.size("weights") - 1)
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = mean_weight * words_per_weight > cap
        num_capped, capped_words, uncapped_weight, corpus_words = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, mean_weight)),
            F.sum("source_size"),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, mean_weight * words_per_weight)
            )
        word_budget = corpus_words if total_words is None else total_words
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _cumulative_integral(weights: Column) -> Column:
    """Compute the cumulative integral of `weights` using the trapezoidal rule with unit spacing."""

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return F.array_append(acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2)

    return F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1), F.array(F.lit(0.0)), add_trapezoid
    )


def _time_at_demand_share(share: Column) -> Column:
    """Return the time at which a row's source reaches `share` of its total demand. `share` must be positive."""
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = F.least(share, F.lit(1.0)) * F.element_at(demand, -1)
    interval = (
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    )
    remaining = target_demand - demand[interval]
    intercept = weights[interval]
    slope = weights[interval + 1] - weights[interval]
    # Solve `intercept * t + slope * t * t / 2 = remaining` for t, in a form that stays valid when the slope is zero.
    t = (
        2
        * remaining
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * remaining, F.lit(0.0))
            )
        )
    )
    return (interval + F.least(t, F.lit(1.0))) / (F.size(weights) - 1)
