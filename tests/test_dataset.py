"""Tests for CSV ingestion and building the source, cleaned and feature tables. The corrupt files are synthetic."""

import gzip
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyworth.errors import (
    RefusedFileError,
    StageError,
    TableExistsError,
    UnreadableDateError,
)
from tallyworth.plans import audits, dataset, publishing
from tallyworth.plans.dataset import Dataset
from tallyworth.sources.inputs import INVOICE_LINES
from tests.odd_shop import boundary_lines, csv_line
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    make_df,
    make_line,
    sorted_rows,
    write_input,
)


@pytest.fixture
def dump_path(tmp_path):
    """Write the boundary-case lines to two valid files, plus a file with one valid and one malformed record."""
    dump_dir = tmp_path / "dump"
    records = list(map(csv_line, boundary_lines()))
    dump_dir.mkdir()
    (dump_dir / "windows.csv").write_bytes(
        "\r\n".join(["﻿" + records[0], "", *records[2::2]]).encode()
    )
    (dump_dir / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(records[1::2]).encode())
    )
    (dump_dir / "broken.csv").write_text(
        f"{records[0]}\n1,MUG,a mug,two,01/05/11,1.0,7,Norland\n"
    )
    return str(dump_dir)


def test_malformed_record_rejects_its_file_and_rerun_overwrites(
    spark, dump_path, tmp_path, caplog
):
    for _ in range(2):
        loaded_df = dataset.load_invoice_dump(
            spark, "", dump_path=dump_path, out_dir=tmp_path
        )
    assert_same_rows(loaded_df, make_df(spark, boundary_lines()))
    (rejected,) = Dataset(spark, tmp_path).refused.read().collect()
    assert (Path(rejected.file_name).name, rejected.bad_records, rejected.reason) == (
        "broken.csv",
        1,
        "quantity",
    )
    assert "broken.csv" in caplog.text


def test_quarantine_excludes_only_the_malformed_record(spark, dump_path, tmp_path):
    (bad_record,) = dataset.quarantine_dump_records(
        spark, "", dump_path=dump_path, out_dir=tmp_path
    ).collect()
    assert ",two," in bad_record.csv_line
    assert Dataset(spark, tmp_path).source.read().count() == len(boundary_lines()) + 1
    report_df = audits.dump_load_report(spark, "", dump_path=dump_path)
    assert [
        row.first_bad_record for row in report_df.collect() if not row.accepted
    ] == [bad_record.record_id]


def test_strict_rebuild_fails_at_load_and_leaves_no_stale_tables(
    spark, dump_path, tmp_path
):
    tables = Dataset(spark, tmp_path)
    tables.rebuild(dump_path)
    with pytest.raises(StageError, match="stage 'load' failed.*broken.csv") as exc_info:
        tables.rebuild(dump_path, strict=True)
    assert isinstance(exc_info.value.__cause__, RefusedFileError)
    assert not (
        tables.source.exists() or tables.cleaned.exists() or tables.features.exists()
    )


def test_rebuild_after_failure_matches_fresh_build(spark, odd_dir, dump_path, tmp_path):
    dataset.refresh_dataset(spark, odd_dir, out_dir=tmp_path / "first")
    failing_df = spark.range(4).selectExpr(
        "assert_true(id < 3, 'stopped for the test') IS NULL AS customer_id"
    )
    with patch.object(
        dataset.features, "customer_features", return_value=failing_df
    ), pytest.raises(StageError):
        dataset.refresh_dataset(
            spark, "", dump_path=dump_path, out_dir=tmp_path / "again"
        )
    features_df = dataset.refresh_dataset(spark, odd_dir, out_dir=tmp_path / "again")

    assert_matches_reference(features_df, odd_dir, "refresh_dataset")
    for name in ("data_source", "data_cleaned", "features_n_target"):
        fresh_df, rebuilt_df = (
            spark.read.parquet(f"{tmp_path}/{run}/{name}") for run in ("first", "again")
        )
        assert sorted_rows(rebuilt_df) == sorted_rows(fresh_df)


def test_publish_registers_views_and_leaves_no_stale_files(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publishing.publish_dataset(spark, odd_dir, out_dir=tmp_path)
    assert_matches_reference(
        spark.sql("SELECT * FROM data_cleaned"), odd_dir, "clean_orders"
    )
    publishing.register_views(Dataset(spark, tmp_path), "default")
    tables = [
        spark.newSession().table(name)
        for name in ("data_source", "data_cleaned", "features_n_target")
    ]
    assert tables[0].schema == INVOICE_LINES.schema
    assert len(list(tmp_path.rglob("part-*"))) == sum(
        len(table.inputFiles()) for table in tables
    )
    assert (tmp_path / "notes.txt").exists()


def test_repairs_dates_and_quarantines_unrepairable_lines(spark, tmp_path):
    repaired = {
        "1/4/11 9:05": "01/04/11 9:05",
        " 03/05/2011 09:00 ": "03/05/11 09:00",
        "2068-12-31": "12/31/68",
        "1/1/1969": "01/01/69",
    }
    already_valid = {
        "01/05/11 10:00": "01/05/11 10:00",
        "03/05/2020": "03/05/20",
        None: None,
    }
    invalid = [
        "",
        "soon",
        "02/30/11",
        "2069-01-01",
        "2011-1-5",
        "01/05/111",
        "01/05/11T10:00",
        "01/05/11\n",
    ]
    write_input(
        tmp_path,
        INVOICE_LINES,
        [make_line("7", day, 1, 1) for day in (*repaired, *already_valid, *invalid)],
    )

    (row,) = dataset.mend_dates_and_rebuild(spark, tmp_path, out_dir=tmp_path).collect()
    assert (
        row.line_count,
        row.mended_lines,
        row.quarantined_lines,
        row.frequency_dnn,
    ) == (15, 4, 8, 4)
    for name, expected in (
        ("data_source", (repaired | already_valid).values()),
        ("undatable_lines", invalid),
    ):
        assert {
            row.invoicedate
            for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        } == set(expected)


def test_strict_dates_fails_rebuild_before_writing_cleaned_table(
    spark, dump_path, tmp_path
):
    Path(dump_path, "late.csv").write_text(csv_line(make_line(None, "soon", 1, 1)))
    with pytest.raises(StageError, match="stage 'clean' failed.*soon"):
        dataset.refresh_dataset(
            spark, "", dump_path=dump_path, out_dir=tmp_path, strict_dates=True
        )
    assert (
        Dataset(spark, tmp_path).source.exists()
        and not Dataset(spark, tmp_path).cleaned.exists()
    )
    with pytest.raises(UnreadableDateError):
        dataset.features_from_invoices(spark, tmp_path, strict_dates=True)


def test_built_dataset_is_valid_input_for_other_jobs(spark, odd_dir, tmp_path):
    features_df = dataset.refresh_dataset(spark, odd_dir, out_dir=tmp_path)
    assert_same_rows(dataset.features_from_invoices(spark, tmp_path), features_df)
    assert_same_rows(dataset.customer_features(spark, tmp_path), features_df)


@pytest.mark.parametrize("job", [dataset.clean_orders, dataset.customer_features])
def test_table_is_overwritten_only_with_refresh(
    spark, job, odd_dir, empty_dir, tmp_path
):
    job(spark, odd_dir, out_dir=tmp_path)
    with pytest.raises(TableExistsError):
        job(spark, empty_dir, out_dir=tmp_path)
    assert job(spark, empty_dir, out_dir=tmp_path, refresh=True).isEmpty()


def test_strict_cleaning_allows_null_dates_but_rejects_unparseable_dates(
    spark, tmp_path
):
    write_input(tmp_path, INVOICE_LINES, boundary_lines())
    assert not dataset.clean_orders(spark, tmp_path, strict=True).isEmpty()
    write_input(tmp_path, INVOICE_LINES, [make_line(None, "02/30/11", 1, 1)])
    with pytest.raises(UnreadableDateError, match="02/30/11"):
        dataset.clean_orders(spark, tmp_path, strict=True)


def test_typed_lines_are_partitioned_by_month(spark, tmp_path):
    write_input(
        tmp_path,
        INVOICE_LINES,
        [
            make_line("7", day, 1, 1)
            for day in ("01/05/11", "01/31/11", "02/01/11", None)
        ],
    )
    assert dataset.typed_invoice_lines(spark, tmp_path, out_dir=tmp_path).count() == 4
    assert (
        spark.read.parquet(f"{tmp_path}/typed_lines/order_month=2011-01-01").count()
        == 2
    )
