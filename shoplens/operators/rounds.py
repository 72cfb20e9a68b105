"""Deciding rows in set-based rounds until none is left open."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def until_decided(state: DataFrame, undecided: Column, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` until no row is undecided. A step that decides nothing is an error, never a partial result."""
    left = state.filter(undecided).count()
    while left:
        state = step(state).checkpoint()
        now = state.filter(undecided).count()
        if now >= left:
            raise RuntimeError(f"{now} rows stay undecided")
        left = now
    return state
