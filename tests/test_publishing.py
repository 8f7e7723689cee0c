"""Publishing gold prepares both reports from one look at the stored fact."""

import pytest

from tallyhouse.definitions import standalone_sql
from tallyhouse.jobs import queries
from tallyhouse.plans.reports import report_customers, report_products
from tallyhouse.plans.star import stored_star
from tallyhouse.sources.inputs import DEFAULT_AS_OF
from tallyhouse.sources.schemas import GOLD
from tests.support import assert_matches_sql, assert_rows, table


def test_stored_fact_is_sampled_once_and_never_counted(
    large_scale, awkward_folder, monkeypatch
):
    frame, passes = type(large_scale.range(0)), []

    def recorded(method):
        def call(rows, *args, **options):
            if any("/fact_sales/" in path for path in rows.inputFiles()):
                passes.append(method.__name__)
            return method(rows, *args, **options)

        return call

    for name in "count", "sample":
        monkeypatch.setattr(frame, name, recorded(getattr(frame, name)))
    queries.publish_gold(large_scale, awkward_folder)
    assert passes == ["sample"]
    for name in "report_customers", "report_products":
        assert_matches_sql(
            large_scale.table(name).toArrow(), awkward_folder, standalone_sql(name)
        )


@pytest.mark.parametrize("report", [report_customers, report_products])
def test_empty_fact_gives_empty_reports(large_scale, report):
    star = stored_star(lambda name: table(large_scale, GOLD[name], []), fact_rows=0)
    assert_rows(report(star, DEFAULT_AS_OF), [])
