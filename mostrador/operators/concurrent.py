"""Submit independent Spark jobs together from a few driver threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_together(steps, workers: int = 4) -> list:
    """Run independent steps that each submit Spark jobs, so small jobs share
    the executors instead of queueing; results keep the order of ``steps``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda step: step(), steps))
