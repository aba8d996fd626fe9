"""Test nightly refreshes, reloads and published tables. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from studylake.jobs import members, nightly, publish
from studylake.sources.logs import RawLogs
from studylake.storage.warehouse import Warehouse
from tests import samples
from tests.comparison import assert_matches_reference, to_sorted_tuples

FIRST, SECOND = "2024-02-28", "2024-02-29"


def _files(warehouse, pattern="**/part-*"):
    return sorted(Path(warehouse.location.path).glob(pattern))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Ingest the edge-case logs in two consecutive batches, publishing the warehouse in between."""
    lines = {
        log: [
            (FIRST if load_date <= SECOND else "2024-03-03", line)
            for load_date, line in entries
        ]
        for log, entries in samples.make_edge_case_logs().items()
    }
    logs = RawLogs(
        spark, samples.write_input(tmp_path_factory.mktemp("deliveries"), lines)
    )
    warehouse = Warehouse.temporary(spark)
    nightly.refresh_warehouse(logs, warehouse, [FIRST])
    first_day_files = [
        file
        for file in _files(warehouse, "*/*/dt=20240228/**/part-*")
        if "/member" not in str(file)
    ]
    table_names = publish.publish_warehouse(warehouse, "refreshed_")
    journal_df = nightly.refresh_warehouse(logs, warehouse)
    return logs, warehouse, first_day_files, table_names, journal_df


def test_refresh_skips_unaffected_partitions_and_is_idempotent(refreshed):
    logs, warehouse, first_day_files, _, journal_df = refreshed
    assert first_day_files and all(file.exists() for file in first_day_files)
    latest_run_df = journal_df.filter("load_date = '2024-03-03'").drop(
        "load_date", "member_paymoney", "registered", "report_rows"
    )
    assert_matches_reference(latest_run_df, "warehouse_daily_run", logs.folder)
    files_before = _files(warehouse)
    nightly.refresh_warehouse(logs, warehouse)
    assert _files(warehouse) == files_before


def test_late_arriving_records_and_reloads_update_earlier_partitions(
    spark, warehouse, tmp_path
):
    account = {"uid": 1, "dn": "campus"}
    lines = {
        "member": [(FIRST, account | {"dt": "20240228"})],
        "payment": [(SECOND, account | {"dt": "20240229", "paymoney": 50})],
        "regtype": [(SECOND, account | {"dt": "20240229", "regsource": "1"})],
    }
    logs = RawLogs(spark, samples.write_input(tmp_path / "input", lines))
    assert to_sorted_tuples(nightly.refresh_warehouse(logs, warehouse)) == [
        (date(2024, 2, 28), "20240228", "campus", 1, 0, 0, 0, 0, Decimal(0), 0, 7),
        (date(2024, 2, 29), "20240228", "campus", 1, 0, 0, 0, 0, Decimal(50), 1, 7),
    ]
    samples.add_lines(
        logs.folder,
        {"payment": [(SECOND, account | {"dt": "20240229", "paymoney": 5})]},
    )
    nightly.refresh_warehouse(logs, warehouse, [SECOND], reload=True)
    assert to_sorted_tuples(
        warehouse.report(members.TOP_PAYERS_TABLE).read(), "paymoney", "regsourcename"
    ) == [(55, "PC")]
