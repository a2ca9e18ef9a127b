"""Check that each query with a SQL definition returns the same rows as that SQL."""

import pytest

from logscope.queries import (
    analysis,
    analysis_sql,
    detection,
    detection_sql,
    evidence,
    evidence_sql,
    incidents,
    incidents_sql,
    reports,
    reports_sql,
    storage,
    storage_sql,
    traces,
    traces_sql,
)
from tests.compare import assert_same_rows, run_sql

MODULE_PAIRS = [
    (analysis, analysis_sql),
    (storage, storage_sql),
    (detection, detection_sql),
    (incidents, incidents_sql),
    (evidence, evidence_sql),
    (reports, reports_sql),
    (traces, traces_sql),
]
SQL_DEFINITION_CASES = [
    pytest.param(getattr(module, name.lower()), sql, id=name.lower())
    for module, sql_module in MODULE_PAIRS
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(module, name.lower())
]


@pytest.mark.parametrize(("query", "sql"), SQL_DEFINITION_CASES)
def test_query_matches_sql_definition(spark, snapshot, query, sql):
    expected = run_sql(snapshot, sql)
    assert expected, "an empty result would prove little"
    assert_same_rows(query(spark, snapshot), expected)
