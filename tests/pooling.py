"""Run the Spark jobs of parametrized tests concurrently.

Queries on tiny inputs are dominated by single-threaded planning, so this speeds up the suite severalfold.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

_MAX_WORKERS = 5


def prefetch_test_results(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[Callable]:
    """Submit `func` calls to a thread pool and yield a proxy that blocks on the matching result.

    Use with `yield from` in a fixture. One call is submitted per selected test that uses the
    fixture, with arguments taken from the test parameters of the same names.
    """
    param_names = inspect.signature(func).parameters
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names) for item in test_items
    )
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    futures = {case: pool.submit(func, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)
