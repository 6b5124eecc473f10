import os
from html.parser import HTMLParser
from pathlib import Path

import pytest
from shelfcast.jobs.corrections import CorrectedSeries
from shelfcast.operators.features import mart_features
from shelfcast.operators.quality import DataQualityError
from shelfcast.operators.staging import observed_demand
from tests.builders import (
    date_at,
    make_df,
    timestamp_at,
    make_sales_rows,
    collect_sorted_tuples,
)

WEEKLY_DEMAND = [10, 12, 11, 15, 14, 30, 28] * 20
DEMANDS = {
    1: WEEKLY_DEMAND[:84] + [3 * v for v in WEEKLY_DEMAND[84:]],
    2: WEEKLY_DEMAND,
    3: WEEKLY_DEMAND[:40],
}


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(spark, "raw_sales", make_sales_rows(DEMANDS, start=-84))


class PageParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.tags = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)


def test_corrections_merge_is_order_independent_and_idempotent(spark, workspace):
    sales_df = make_df(spark, "raw_sales", make_sales_rows({1: [1, 2, 3, 4]}))
    newer_batch = [
        (5, 1, date_at(0), 9, True, timestamp_at(9)),
        (4, 1, date_at(1), None, False, timestamp_at(9)),
    ]
    newer_batch += [
        (6, 1, date_at(7), 7, False, timestamp_at(9)),
        (7, 1, None, 1, False, timestamp_at(9)),
    ]
    older_batch = [
        (8, 1, date_at(0), 50, False, timestamp_at(8)),
        (3, 1, date_at(1), 60, False, timestamp_at(9)),
    ]
    older_batch += [
        (9, 1, date_at(2), 3, False, timestamp_at(1)),
        (1, 1, date_at(7), 0, True, timestamp_at(1)),
    ]
    series = CorrectedSeries(workspace).take_sales(sales_df)
    for batch in (newer_batch, older_batch + older_batch, newer_batch):
        series.merge(make_df(spark, "sales_corrections", batch))
    assert [row[1:] for row in collect_sorted_tuples(series.days())] == [
        (date_at(1), None, "updated", 4),
        (date_at(2), 3, "updated", 9),
        (date_at(3), 4, "raw", None),
        (date_at(7), 7, "inserted", 6),
    ]
