"""Run independent test cases concurrently, since queries on small inputs spend most of their time waiting."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession


def run_cases_concurrently(
    func: Callable, cases: Iterable[tuple]
) -> dict[tuple, Future]:
    """Return a completed future of `func(*case)` for each case. Exceptions are raised only on calling `result()`."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def run_queries(
    spark: SparkSession, cases: Iterable[tuple[Callable, str]]
) -> Callable[[Callable, str], pa.Table]:
    """Run each query on its folder and return a function that looks up results by query and folder."""
    futures = run_cases_concurrently(
        lambda query, folder: query(spark, folder).toArrow(), cases
    )
    return lambda query, folder: futures[query, folder].result()
