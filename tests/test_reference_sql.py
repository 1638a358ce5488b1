"""Jobs compared, as bags of rows, with DuckDB SQL that states their result."""

from __future__ import annotations

import pytest

from compare import duck, same_bag
from strata.plans import gold


def test_monthly_replay_matches_reference_sql(spark, small_dir):
    ok, detail = same_bag(gold.scd2_replay_history(spark, small_dir), duck(small_dir), gold.REPLAY_HISTORY_SQL)
    assert ok, detail
