"""Tests for running steps concurrently."""

from __future__ import annotations

import time
from threading import Barrier

import pytest

from tillbook.threads import run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def step() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "sales")
    assert run_concurrently(spark, {"a": step, "b": step}) == {
        "a": "sales",
        "b": "sales",
    }


def test_exception_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def slow_step() -> None:
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": slow_step})
    assert completed == ["slow"]
