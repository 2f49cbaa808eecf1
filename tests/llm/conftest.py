"""Fixtures for the corpus operators."""

from __future__ import annotations

from functools import reduce

import pytest

from tallyhouse.llm import counting


@pytest.fixture
def cut_buckets_answered_backwards(monkeypatch: pytest.MonkeyPatch) -> None:
    """Count in five buckets, which don't split evenly over two or three passes, and union the passes in reverse."""
    plan_hops = counting._plan_hops
    monkeypatch.setattr(
        counting, "_plan_hops", lambda _, fan_out: plan_hops(5, fan_out)
    )
    monkeypatch.setattr(
        counting, "reduce", lambda union, passes: reduce(union, list(passes)[::-1])
    )
