"""Customer pipeline from landed files to logged validation results: bronze, silver, gold, validation.

Tasks run in that order, and a failure stops the remaining tasks. Only one run can lock a namespace at a
time. Each task replaces its tables only after they are fully written and is then recorded as finished,
so an interrupted run can resume without repeating work or logging its checks twice.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.layers import BRONZE, GOLD_SUMMARY, SILVER
from smeltwork.plans.bronze import Types, append_bronze, load_bronze
from smeltwork.plans.gold import publish_gold
from smeltwork.plans.silver import merge_silver, seed_silver, transform_silver
from smeltwork.plans.validation import ValidationReport, validate_layers
from smeltwork.run import Run
from smeltwork.sources.ledger import RunLedger
from smeltwork.sources.tables import Namespace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    """Reports from the tasks run in this attempt, keyed by task name, and the final validation report."""

    reports: dict[str, object]
    validation: ValidationReport


def run_daily(
    source: str,
    namespace: Namespace,
    run: Run,
    *,
    types: Types = None,
    resume: bool = False,
    take_over: bool = False,
) -> RunOutcome:
    """Rebuild every layer from all files under `source`. `types` is passed to `load_bronze`.

    `resume` skips tasks that an earlier attempt of this run finished. `take_over` starts the run
    even if a killed attempt left a stale lock on the namespace.
    """
    tasks = {
        "bronze": lambda: load_bronze(source, namespace, run, types),
        "silver": lambda: transform_silver(namespace, run),
        "gold": lambda: publish_gold(namespace, run),
    }
    return _run_tasks(tasks, namespace, run, resume, take_over)


def run_incremental(
    source: str,
    namespace: Namespace,
    run: Run,
    *,
    resume: bool = False,
    take_over: bool = False,
) -> RunOutcome:
    """Append only the new files under `source` to bronze, merge them into silver, and refresh gold."""
    tasks = {
        "bronze": lambda: append_bronze(source, namespace, run),
        "silver": lambda: _merge_new_loads(namespace, run),
        "gold": lambda: publish_gold(namespace, run),
    }
    return _run_tasks(tasks, namespace, run, resume, take_over)


def run_summary(namespace: Namespace, outcome: RunOutcome) -> DataFrame:
    """Summarize a finished run in one row: bronze row count, gold summary, row-loss warning and validation result."""
    validation = outcome.validation
    bronze_records = (
        validation.checks.filter(F.col("table_name") == BRONZE)
        .select("record_count")
        .scalar()
    )
    return (
        namespace.read(GOLD_SUMMARY)
        .drop("total_records", "snapshot_date", "metric_name")
        .select(
            bronze_records.alias("bronze_records"),
            "*",
            F.lit(validation.drop_warning).alias("drop_warning"),
            F.lit(validation.verdict).alias("verdict"),
        )
    )


def _run_tasks(
    tasks: dict[str, Callable[[], object]],
    namespace: Namespace,
    run: Run,
    resume: bool,
    take_over: bool,
) -> RunOutcome:
    ledger = RunLedger(namespace)
    reports = {}
    with ledger.attempt(run.run_id, resume=resume, take_over=take_over) as attempt:
        for name, task in tasks.items():
            if ledger.is_finished(attempt, name):
                logger.info("run %s has already finished %s", run.run_id, name)
                continue
            reports[name] = task()
            ledger.finish(attempt, name)
        return RunOutcome(
            reports, validate_layers(namespace, run, batch=f"attempt_{attempt.first}")
        )


def _merge_new_loads(namespace: Namespace, run: Run) -> None:
    """Merge new bronze rows into silver, including any left unmerged by earlier interrupted runs."""
    if not (changes := namespace.news(BRONZE, SILVER)):
        return
    if namespace.precedence(SILVER) and not changes.all_rows:
        merge_silver(namespace, changes.rows, run.as_of, changes.batch)
    else:
        seed_silver(namespace, namespace.read(BRONZE), run.as_of, changes.batch)
