"""Check that every job with a reference SQL query matches it and avoids cross joins."""

from __future__ import annotations

import re

import pytest

from logtally.catalog import jobs
from logtally.models import sql as models_sql
from logtally.plans import sql as plans_sql
from logtally.reports import sql as reports_sql
from logtally.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (plans_sql, reports_sql, models_sql, streaming_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name, capsys):
    expected = run_sql(data_dir, STATEMENTS[name])
    result = jobs()[name](spark, data_dir)

    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    result.explain()
    assert not re.search("CartesianProduct|NestedLoopJoin", capsys.readouterr().out)
