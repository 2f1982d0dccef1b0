"""A spillable, run-length encoded collection of the values passed to a reducer for one key."""

from __future__ import annotations

import os
import pickle
import tempfile
import weakref
from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat
from typing import Any

# A run of consecutive equal values: (value, run length, order column value at its first row).
ValueRun = tuple[Any, int, Any]

MAX_RUNS_IN_MEMORY = 10_000


def _deep_copy(value: Any) -> Any:
    return pickle.loads(pickle.dumps(value))


class GroupedValues:
    """The values for one key. Supports ``len`` and repeated iteration.

    Lists and dicts are deep-copied on every read, so mutating one does not affect the others. Runs
    beyond ``MAX_RUNS_IN_MEMORY`` spill to an anonymous temporary file in Spark's local directory,
    visible only to this task.
    """

    def __init__(self, runs: Iterable[ValueRun], is_mutable: bool) -> None:
        runs = iter(runs)
        self._is_mutable = is_mutable
        self._first_page = list(islice(runs, MAX_RUNS_IN_MEMORY))
        self._page_starts: list[int] = []
        self._length: int | None = None
        if len(self._first_page) == MAX_RUNS_IN_MEMORY:
            self._spill(runs)

    def _spill(self, runs: Iterator[ValueRun]) -> None:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self._file = tempfile.TemporaryFile(dir=spill_dir or None)
        weakref.finalize(self, self._file.close)
        while page := list(islice(runs, MAX_RUNS_IN_MEMORY)):
            self._page_starts.append(self._file.tell())
            pickle.dump(page, self._file)

    def _page_at(self, offset: int) -> list[ValueRun]:
        self._file.seek(offset)
        return pickle.load(self._file)

    def _stored(self) -> Iterable[ValueRun]:
        if not self._page_starts:
            return self._first_page
        return chain(
            self._first_page, chain.from_iterable(map(self._page_at, self._page_starts))
        )

    def __len__(self) -> int:
        if self._length is None:
            self._length = sum(count for _, count, _ in self._stored())
        return self._length

    def __iter__(self) -> Iterator[Any]:
        values = chain.from_iterable(
            repeat(value, count) for value, count, _ in self._stored()
        )
        return map(_deep_copy, values) if self._is_mutable else values

    def __contains__(self, item: object) -> bool:
        return any(value == item for value, _, _ in self._stored())

    def runs(self) -> Iterator[ValueRun]:
        """Yield ``(value, count, start)`` for each run of consecutive equal values.

        ``start`` is the order column's value at the first row of the run. Without an order column
        it is None, and values that Spark can sort are ascending, so each distinct value is one run.
        """
        current = None
        for run in (
            map(_deep_copy, self._stored()) if self._is_mutable else self._stored()
        ):
            if current is None:
                current = run
            elif run[0] == current[0]:
                current = (current[0], current[1] + run[1], current[2])
            else:
                yield current
                current = run
        if current is not None:
            yield current
