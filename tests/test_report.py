"""The order report against its SQL statement and hand-worked cases."""

from __future__ import annotations

import pytest

from ordermill.plans import daily, reference_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_order_report_distinct_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    df = daily.order_report_distinct(spark, tables)
    assert df.columns[-1] == "date" and len(df.columns) == 13
    assert_same_rows(df, reference_sql("order_report_distinct"), tables)


def test_report_as_sql_over_temp_views_equals_dataframe_report(spark, sf001):
    from ordermill.operators import normalize, report
    from ordermill.operators.views import ORDER_REPORT_SQL, query_temp_views
    from ordermill.sources.tables import daily_batch, latest_folder_date, order_docs
    docs = order_docs(spark, sf001)
    d = latest_folder_date(docs)
    tables = normalize.normalize_batch(daily_batch(docs, d), d)
    via_sql = query_temp_views(spark, tables.as_dict(), ORDER_REPORT_SQL, d)
    via_df = report.order_report(tables, d)
    assert sorted(map(repr, via_sql.collect())) == sorted(map(repr, via_df.collect()))
