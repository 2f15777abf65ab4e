"""Driver loop for iterative algorithms with per-group convergence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from arealens.runtime.lookups import materialize

_MAX_REPORTED_GROUPS = 20


class ConvergenceError(RuntimeError):
    """Raised when one or more groups fail to converge to the required tolerance."""


def iterate_until_converged(
    step: Callable[[DataFrame | None, int], DataFrame],
    state: DataFrame | None,
    keys: Sequence[str],
    max_iterations: int,
) -> DataFrame:
    """Apply ``step`` until every group converges and return the final row for each group.

    ``step`` takes the unconverged groups and the iteration number, and returns one row per group
    with a ``converged`` flag. Partial results are never returned: after ``max_iterations``, a
    ConvergenceError reports the remaining groups.
    """
    converged_dfs, unconverged_rows = [], []
    for iteration in range(max_iterations):
        result = materialize(step(state, iteration))
        converged_dfs.append(result.where("converged"))
        state = result.where("converged IS NOT TRUE").drop("converged")
        if not (unconverged_rows := state.select(*keys).take(_MAX_REPORTED_GROUPS)):
            return reduce(DataFrame.unionByName, converged_dfs)
    unconverged_keys = [row.asDict() for row in unconverged_rows]
    raise ConvergenceError(
        f"No convergence within {max_iterations} passes for {unconverged_keys}."
    )
