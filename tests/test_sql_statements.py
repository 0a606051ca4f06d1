"""Every query with a SQL statement returns the same rows as that statement, on clean and odd data."""

import pytest

from evaltables import jobs
from evaltables.operators.sql import names_with_sql, sql_statement

from .compare import assert_same
from .conftest import duck_for

ORDERLESS = names_with_sql()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", ORDERLESS)
def test_matches_sql_statement(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    con = duck_for(folder)
    rel = con.sql(sql_statement(name))
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same(got, want, df.columns)
