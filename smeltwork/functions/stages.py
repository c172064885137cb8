"""Release stage detection from announcement titles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltwork.functions.columns import any_of, first_match


@dataclass(frozen=True)
class Stage:
    """A rule matching titles that contain any of `phrases` and none of `unless`. Both must be lowercase."""

    phrases: tuple[str, ...]
    unless: tuple[str, ...] = ()

    def named_in(self, title: Column) -> Column:
        text = F.lower(title)
        return any_of(map(text.contains, self.phrases)) & ~any_of(
            map(text.contains, self.unless)
        )


BETA = Stage(("beta",))
PREVIEW = Stage(("public preview",))
GENERALLY_AVAILABLE = Stage(("generally available", "(ga)"))
DEPRECATED = Stage(("deprecat",))

# Highlight stages, highest priority first. The substring "ga" anywhere in a title, as in "(GA)" or
# "gateway", excludes it from top priority; pass other stages to `stage_priority` to override this.
HIGHLIGHT_STAGES = (Stage(("generally available",), unless=("ga",)), PREVIEW, BETA)

# Words that describe a feature's release stage rather than its topic.
STAGE_WORDS = (
    "generally",
    "available",
    "public",
    "preview",
    "beta",
    "deprecated",
    "deprecation",
)


def stage_priority(title: Column, stages: Sequence[Stage] = HIGHLIGHT_STAGES) -> Column:
    """Return the zero-based index of the first matching stage. Unmatched and null titles rank last."""
    return first_match(
        ((stage.named_in(title), priority) for priority, stage in enumerate(stages)),
        len(stages),
    )


def stage_label(title: Column, stages: dict[str, Stage]) -> Column:
    """Return the label of the first matching stage, or null if none matches."""
    return first_match(
        (stage.named_in(title), label) for label, stage in stages.items()
    )
