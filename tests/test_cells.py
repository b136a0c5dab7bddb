import datetime as dt

from capturelake.operators.cells import (cell_transfer_audit, key_range_scan, reassemble_partial,
                                         rebuild_from_cells, value_counts)

SCHEMA = "row_key string, family string, qualifier string, cell_ts timestamp, value binary"


def cells(spark, rows):
    t = dt.datetime(2026, 2, 2)
    return spark.createDataFrame([(k, f, q, t + dt.timedelta(seconds=s), v) for k, f, q, s, v in rows], SCHEMA)


def test_key_range_is_text_order(spark):
    df = cells(spark, [(k, "cf", "so", 0, b"x") for k in ["1", "29999", "3", "30", "2"]])
    keys = sorted(r["row_key"] for r in key_range_scan(df, "2", "3").collect())
    assert keys == ["2", "29999"]
    assert sorted(r["row_key"] for r in key_range_scan(df, "2", "").collect()) == ["2", "29999", "3", "30"]


def test_audit_trims_count_and_rebuild(spark):
    rows = [("1|a", "chunks", "0", 0, b"x"), ("1|a", "chunks", "1", 0, b"y"), ("1|a", "chunks", "65535", 0, b" 2\n"),
            ("1|a", "chunks", "1", 5, b"Y"), ("1|a", "meta", "note", 0, b"n"),
            ("2|b", "chunks", "0", 0, b"q"), ("2|b", "chunks", "65535", 0, b"two")]
    df = cells(spark, rows)
    audit = {r["row_key"]: (r["declared"], r["received"], r["status"]) for r in cell_transfer_audit(df).collect()}
    assert audit == {"1|a": (2, 2, "complete"), "2|b": (None, 1, "no_trailer")}
    built = rebuild_from_cells(df).collect()
    assert [(r["transfer_key"], bytes(r["content"]), r["file_name"]) for r in built] == [("1|a", b"xY", "1_a.pcap")]


def test_reassemble_partial_first_seq(spark):
    rows = [("k", "chunks", str(i), 0, bytes([97 + i])) for i in range(4)] + [("k", "chunks", "65535", 0, b"4")]
    df = cells(spark, rows)
    assert bytes(reassemble_partial(df).collect()[0]["content"]) == b"bcd"
    assert bytes(reassemble_partial(df, first_seq=0).collect()[0]["content"]) == b"abcd"


def test_value_counts_take_latest_value(spark):
    rows = [("1", "cf", "so", 0, b"portal"), ("1", "cf", "so", 9, b"Portal"), ("2", "cf", "so", 0, b"portal"),
            ("3", "cf", "title", 0, b"t"), ("4", "raw", "so", 0, b"portal")]
    got = sorted((bytes(r["value"]), r["n_rows"]) for r in value_counts(cells(spark, rows)).collect())
    assert got == [(b"Portal", 1), (b"portal", 1)]


def test_wide_rows_report_rows_scanned(spark, small_tables):
    from capturelake.plans import cell_jobs

    rows = cell_jobs.wide_rows_job(spark, small_tables).collect()
    assert cell_jobs.rows_scanned() == len(rows) > 0
    assert all(r["n_cells"] == len(r["columns"]) for r in rows)


def test_compaction_keeps_newest_versions_and_swaps_table(spark, tmp_path):
    from capturelake.operators.cells import compact_versions, latest_cells
    from capturelake.sources.cells import CellTable

    rows = [("k", "cf", "q", s, bytes([s])) for s in (1, 5, 3, 9)] + [("j", "cf", "q", 2, b"j")]
    table = CellTable(spark, str(tmp_path / "cells"))
    table.write_batch(cells(spark, rows), 0)
    before = sorted(tuple(r) for r in latest_cells(table.versions()).collect())
    table.replace_with(compact_versions(table.versions().drop("batch"), 2))
    kept = sorted((r["row_key"], r["cell_ts"].second) for r in table.versions().collect())
    assert kept == [("j", 2), ("k", 5), ("k", 9)]
    assert sorted(tuple(r) for r in latest_cells(table.versions()).collect()) == before
    table.append(cells(spark, [("k", "cf", "q", 20, b"new")]))
    assert {bytes(r["value"]) for r in table.read_view().collect()} == {b"new", b"j"}


def test_compaction_keeps_the_read_view_when_times_are_equal(spark, tmp_path):
    from capturelake.plans.cell_jobs import cell_version_compaction_job
    from capturelake.sources.cells import CellTable

    table = CellTable(spark, str(tmp_path / "cells"))
    for batch in range(3):
        table.write_batch(cells(spark, [(f"k{i}", "cf", "q", 7, b"%d" % batch) for i in range(20)]), batch)
    cell_version_compaction_job(spark, "", table_path=table.path)
    assert {bytes(r["value"]) for r in table.read_view().collect()} == {b"2"}


def test_upsert_and_counts_keep_what_a_table_holds(spark, small_tables, tmp_path):
    from capturelake.plans.cell_jobs import cell_upsert_job, key_range_value_counts_job
    from capturelake.sources.cells import CellTable

    table = CellTable(spark, str(tmp_path / "cells"))
    table.write_batch(cells(spark, [("only here", "cf", "q", 0, b"x")]), 0)
    view = cell_upsert_job(spark, small_tables, table.path)
    assert view.where("row_key = 'only here'").count() == 1 and view.count() > 1

    counts = str(tmp_path / "counts")
    first = key_range_value_counts_job(spark, small_tables, None, "5", table_path=counts).count()
    key_range_value_counts_job(spark, small_tables, "5", None, table_path=counts)
    by_run = [r["count"] for r in CellTable(spark, counts).versions().groupBy("batch").count().orderBy("batch").collect()]
    assert len(by_run) == 2 and by_run[0] == first > 0


def test_a_range_scan_opens_only_files_that_can_hold_its_keys(spark, tmp_path):
    from capturelake.sources.cells import CellTable

    table = CellTable(spark, str(tmp_path / "cells"))
    table.create_if_absent()
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so few cells would fit one file
    for batch in range(2):
        table.append(cells(spark, [(f"{k:03}", "cf", "q", batch, b"v") for k in range(400)]))
    spark.conf.set(coalesce, "true")
    assert len(table.versions().inputFiles()) > 8
    for first, last, count in (("100", "102", 6), ("100", None, 600), (None, "0", 0), ("", "", 0), ("9", None, 0), (None, None, 800)):
        assert table.scan(first, last).count() == count
    assert len(table.scan("100", "102").inputFiles()) <= 4
    table.replace_with(table.versions())
    assert table.scan("100", "102").count() == 6 and table.scan().count() == 800
