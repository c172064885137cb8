"""Track which run holds the lock on a namespace and which tasks it has completed.

The ledger is stored as small files alongside the tables, so it survives process restarts. Each attempt
claims the next sequence number by creating its file exclusively, so only one concurrent attempt can
succeed. The ledger is append-only.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import timedelta
from itertools import count

from smeltwork.sources.storage import StoragePath
from smeltwork.sources.tables import Namespace

# How long an attempt that never releases its lock (e.g. a killed process) blocks other runs.
DEFAULT_LEASE = timedelta(hours=24)


class NamespaceBusyError(RuntimeError):
    """Raised when another run holds the namespace lock."""


@dataclass(frozen=True)
class Attempt:
    """A single attempt of a run. Resumed attempts keep the original attempt's number in `first`."""

    number: int
    first: int
    run_id: str
    expires_at: float


class RunLedger:
    """Restricts a namespace to one run at a time and records that run's completed tasks."""

    def __init__(self, namespace: Namespace):
        self._folder = namespace.folder / "run-ledger"

    @contextmanager
    def attempt(
        self,
        run_id: str,
        *,
        resume: bool = False,
        take_over: bool = False,
        lease: timedelta = DEFAULT_LEASE,
    ) -> Iterator[Attempt]:
        """Acquire the namespace lock and release it on exit.

        With `resume`, inherit the latest attempt's completed tasks, but only if it has the same run ID,
        since an intervening run may have changed the tables. `take_over` overrides an active lock; the
        caller must be sure that the attempt holding it is no longer running.
        """
        number = self._next_number()
        claim_path = self._file(number - 1, "json")
        latest = _read_attempt(claim_path) if number > 1 else None
        if number > 1 and not take_over and (latest is None or self._is_open(latest)):
            raise NamespaceBusyError(f"the run in {claim_path.uri} holds the namespace")
        first_number = (
            latest.first if resume and latest and latest.run_id == run_id else number
        )
        attempt = Attempt(
            number, first_number, run_id, time.time() + lease.total_seconds()
        )
        try:
            self._file(number, "json").create(json.dumps(asdict(attempt)))
        except FileExistsError as error:
            raise NamespaceBusyError(
                "another run claimed the namespace first"
            ) from error
        try:
            yield attempt
        finally:
            self._file(number, "closed").create()

    def is_finished(self, attempt: Attempt, task: str) -> bool:
        return self._file(attempt.first, f"{task}.done").exists()

    def finish(self, attempt: Attempt, task: str) -> None:
        self._file(attempt.first, f"{task}.done").create()

    def _file(self, number: int, suffix: str) -> StoragePath:
        return self._folder / f"{number:08d}.{suffix}"

    def _next_number(self) -> int:
        """Return the next attempt number. Numbers are contiguous, so a binary search avoids listing the files."""

        def is_unclaimed(number: int) -> bool:
            return not self._file(number, "json").exists()

        upper_bound = next(filter(is_unclaimed, (2**power for power in count())))
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
        )

    def _is_open(self, attempt: Attempt) -> bool:
        return (
            time.time() < attempt.expires_at
            and not self._file(attempt.number, "closed").exists()
        )


def _read_attempt(claim_path: StoragePath) -> Attempt | None:
    """Read an attempt from its claim file, or return None if the file has been created but not yet written."""
    text = claim_path.read_text()
    return Attempt(**json.loads(text)) if text else None
