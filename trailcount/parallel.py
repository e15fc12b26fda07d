"""Submitting independent Spark jobs from the driver at the same time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: Sequence, fn: Callable, workers: int = 4) -> list:
    """``[fn(t) for t in tasks]`` with up to ``workers`` running at once; Spark schedules their jobs together."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(fn, tasks))
