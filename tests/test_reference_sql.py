"""Every query with reference SQL returns exactly what the SQL states.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import compare
from conftest import data_dir
from threadscope.plans import queries
from threadscope.plans.reference_sql import ORACLE_SQL
from threadscope.streaming import queries as streaming_queries


def query(name):
    return getattr(queries, name, None) or getattr(streaming_queries, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    ok, message = compare(query(name)(spark, base), ORACLE_SQL[name], base)
    assert ok, message
