"""Physical-plan properties: pushdown, exchange count and no Python stages where none is needed."""

import os

from capturelake.plans import cell_jobs, frame_jobs

PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_is_pushed_into_the_scan(spark, small_tables):
    plan = plan_text(cell_jobs.key_range_scan_job(spark, small_tables, "1770", "1771"))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(row_key,1770)" in plan and "LessThan(row_key,1771)" in plan


def test_rebuild_shuffles_payloads_once(spark, small_tables):
    plan = plan_text(frame_jobs.reassemble_transfers_job(spark, small_tables))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_frame_jobs_stay_in_the_jvm(spark, small_tables):
    for job in (frame_jobs.frame_decode_job, frame_jobs.transfer_audit_job, frame_jobs.frame_counts_job,
                frame_jobs.reassemble_transfers_job, cell_jobs.cell_transfer_audit_job,
                cell_jobs.latest_cell_view_job):
        plan = plan_text(job(spark, small_tables))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_audit_reads_no_key_column(spark, small_tables):
    plan = plan_text(frame_jobs.transfer_audit_job(spark, small_tables))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert os.path.basename(small_tables) in plan


def test_files_are_checked_after_one_shuffle(spark, small_tables):
    assert plan_text(frame_jobs.complete_files_from_frames_job(spark, small_tables)).count("Exchange") == 1


def test_ordered_scans_window_per_block(spark, small_tables):
    import re

    for job in (frame_jobs.ordered_chunks_job, frame_jobs.late_frames_after_completion_job,
                frame_jobs.missing_chunk_ranges_job):
        plan = plan_text(job(spark, small_tables))
        windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
        assert windows, job.__name__
        # A window over a whole transfer is allowed only over block summaries (ordered by block).
        whole = [(p, o) for p, o in windows if "transfer_key" in p and "blk" not in p and "seq" not in p]
        assert all("blk" in o for _, o in whole), (job.__name__, whole)
