"""Saved recommenders: block scoring, neighbours, unknown runs, and the choice of a setting."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise import jobs


def test_an_unknown_run_fails_before_writing(spark, small):
    before = jobs.publish_saved_run(spark, small, "20261128_233000").count()
    with pytest.raises(ValueError, match="no saved model"):
        jobs.publish_saved_run(spark, small, "20200101_000000")
    assert before and {r[0] for r in jobs.publish_saved_run(spark, small, "20261129_233000").select("run_id").distinct().collect()} == {
        "20261129_233000"}
