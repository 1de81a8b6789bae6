"""The named jobs, by name, for scripts and the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.plans import rides, series, signals, streams, text, topics

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (rides, topics, signals, series, text, streams)


def all_jobs() -> dict[str, Job]:
    """Every public job function of ``eventflow.plans``: name -> function of
    ``(spark, folder)``."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", "") != module.__name__:
                continue
            required = [
                p
                for p in inspect.signature(value).parameters.values()
                if p.default is inspect.Parameter.empty and p.kind is p.POSITIONAL_OR_KEYWORD
            ]
            if [p.name for p in required] != ["spark", "folder"]:
                continue
            jobs[name] = value
    return dict(sorted(jobs.items()))
