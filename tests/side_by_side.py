"""Run parametrized test cases concurrently, since single-threaded planning dominates Spark's runtime on small inputs."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 4


def get_selected_param_values(
    request: pytest.FixtureRequest, test_func: Callable, param_name: str
) -> list:
    """Return a parameter's distinct values across the test's cases selected for this run."""
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]
    return list(dict.fromkeys(case.callspec.params[param_name] for case in cases))


def run_checks_concurrently(
    check: Callable[[str], object], names: list[str]
) -> dict[str, Future]:
    """Run `check` concurrently for each name and wait for all calls. Each future's `result()` re-raises any error."""
    with ThreadPoolExecutor(THREADS) as pool:
        return {name: pool.submit(check, name) for name in names}
