"""Submitting independent Spark jobs together.

Writing five raw tables, five staging tables or five marts are independent
jobs. Submitting them from separate driver threads lets Spark schedule their
tasks side by side, so small tables do not leave most executor slots idle
while they run one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run each task (a function that triggers Spark jobs) concurrently and
    return their results by name; the first failure is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
