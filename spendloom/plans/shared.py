"""Sharing intermediate results between the steps of a job, and running independent steps side by side."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.scratch import materialize

# Which of a plan's `stored_for_reuse` frames are read more than once: all, none, or those named.
Reuse = bool | Collection[str]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the steps' Spark jobs at the same time, so that none leaves the cluster idle. Returns their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, step: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """`in_parallel` for one step on several items."""
    return run_in_parallel(spark, *(partial(step, item) for item in items))


class Plan:
    """Frames that depend on one another. Each is a property, and is worked out only if something asks for it."""

    def __init__(self, spark: SparkSession, reuse: Reuse) -> None:
        self.spark = spark
        self._reuse = reuse
        self._locks: dict[str, Lock] = {}
        self._frames: dict[str, DataFrame] = {}

    def gather(self, *names: str) -> list[DataFrame]:
        """The named frames, worked out side by side."""
        return parallel_map(self.spark, partial(getattr, self), names)

    def reuses(self, name: str) -> bool:
        return self._reuse if isinstance(self._reuse, bool) else name in self._reuse


def once(compute: Callable[[Any], DataFrame]) -> property:
    """A property of a `Plan` that is computed on first use only, even if several threads ask for it."""
    name = compute.__name__

    def get(plan: Plan) -> DataFrame:
        with plan._locks.setdefault(name, Lock()):
            if name not in plan._frames:
                plan._frames[name] = compute(plan)
            return plan._frames[name]

    return property(get, doc=compute.__doc__)


def stored(compute: Callable[[Any], DataFrame]) -> property:
    """`once`, and the frame is materialized."""

    @wraps(compute)
    def materialized(plan: Plan) -> DataFrame:
        return materialize(compute(plan), compute.__name__)

    return once(materialized)


def stored_for_reuse(compute: Callable[[Any], DataFrame]) -> property:
    """`stored` if the plan reuses the frame. Otherwise it stays lazy, and is pruned to what reads it."""

    @wraps(compute)
    def as_needed(plan: Plan) -> DataFrame:
        frame = compute(plan)
        return (
            materialize(frame, compute.__name__)
            if plan.reuses(compute.__name__)
            else frame
        )

    return once(as_needed)
