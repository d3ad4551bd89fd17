"""Run jobs for parametrised tests concurrently, since query planning dominates runtime on small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame


def run_jobs_in_background(
    request: pytest.FixtureRequest, run_job: Callable[[Callable], DataFrame]
) -> Iterator[dict[Callable, Future]]:
    """Yield a mapping from each job to a future holding ``run_job(job)`` as an Arrow table.

    Call this from a fixture. Jobs come from the ``job`` parameter of the selected tests that use that fixture.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)
    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(lambda job=job: run_job(job).toArrow()) for job in jobs}
    pool.shutdown(cancel_futures=True)
