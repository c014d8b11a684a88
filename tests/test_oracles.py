"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import data_folder, differences
from pairpath.plans import table_queries
from pairpath.sql import statements

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_statement(spark, name, scale):
    query = getattr(table_queries, name)
    folder = data_folder(scale)
    assert differences(query(spark, folder), STATEMENTS[name], folder) == []
