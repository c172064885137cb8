"""The ID and logical timestamp of a job run."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Run:
    """A single run of a job.

    Jobs derive all audit timestamps from `as_of` (a naive UTC datetime), never from the wall clock,
    so a rerun produces the same rows.
    """

    run_id: str
    as_of: datetime

    def __post_init__(self) -> None:
        if not self.run_id:
            raise ValueError("a run needs an id")
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a UTC time without a zone")
