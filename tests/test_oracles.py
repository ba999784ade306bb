"""Every query that SQL can state exactly, compared with its DuckDB reference SQL."""

import pytest

from botsieve.plans import  topic, topic_sql
from helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_rows_match_reference_sql(spark, data_root, folder):
    """The reject reason's wording is free; the rejected rows themselves are not."""
    base = f"{data_root}/{folder}"
    sql = "WITH " + topic_sql.VALID_EVENTS_CTE + """
SELECT "partition", "offset", arrival_ts, v AS value FROM checked
WHERE status IN ('blank', 'invalid')
"""
    got = topic.rejected_events(spark, base)
    assert got.where("reason IS NULL").count() == 0
    assert_same(got.drop("reason"), duck(base), sql)
