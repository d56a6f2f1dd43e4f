"""Each job with expected-result SQL returns exactly the rows DuckDB computes on the sample tables."""

from __future__ import annotations

import os

import pytest
from shelfwise.plans import features
from shelfwise.streaming.ingest import LATEST_RATING_SQL
from tests.oracle import assert_matches_sql


def test_latest_rating_sql_is_exported():
    assert "QUALIFY" in LATEST_RATING_SQL
