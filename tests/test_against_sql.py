"""Every query that has a plain-SQL statement returns exactly its rows, on
the regular tables and on the small tables with nulls, copies and repeated
keys."""

from __future__ import annotations

import pytest

from duowiki.plans import queries
from duowiki.plans.sql import STATEMENTS
from tests.conftest import data_dir
from tests.oracle import compare, connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, folder, name):
    con = connect(folder)
    df = getattr(queries, name)(spark, folder)
    extra, missing = compare(df, con, STATEMENTS[name])
    assert not extra and not missing, (
        f"{name}: {sum(extra.values())} extra rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:3]}")
