"""Run a test module's jobs concurrently in the background to speed up the suite."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

MAX_CONCURRENT_JOBS = 5


@contextmanager
def ahead_of_time(run: Callable, cases: Iterable[Hashable]) -> Iterator[Callable]:
    """Submit ``run(*case)`` per distinct case and yield a function that waits for a case's result."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {case: pool.submit(run, *case) for case in dict.fromkeys(cases)}
    try:
        yield lambda *case: futures[case].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the values of ``param_names`` for each selected test in the module that has them all."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        tuple(map(params.get, param_names))
        for params in selected_params
        if set(param_names) <= set(params)
    ]
