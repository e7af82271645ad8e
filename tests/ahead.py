"""Run the slow part of parametrized test cases concurrently.

On small data, single-threaded query planning dominates runtime, so queries can run in parallel.
"""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 4


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[Hashable, Future]:
    """Submit ``run_case(case)`` for each `case` of the selected tests using the calling fixture."""
    cases = dict.fromkeys(
        test.callspec.params["case"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {case: pool.submit(run_case, case) for case in cases}
