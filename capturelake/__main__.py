"""Run one job from the command line and write its result as Parquet.

    python -m capturelake JOB TABLES_DIR OUT_DIR [--master URL] [--checkpoint-dir DIR]

``JOB`` is a job name such as ``complete_files_from_frames``; the function
``<JOB>_job`` is looked up in the batch plan modules and the streaming jobs.
"""

from __future__ import annotations

import argparse
import importlib
import sys

JOB_MODULES = ("capturelake.plans.frame_jobs", "capturelake.plans.delivery_jobs", "capturelake.plans.cell_jobs",
               "capturelake.plans.capture_jobs", "capturelake.plans.export_jobs", "capturelake.plans.format_jobs",
               "capturelake.plans.model_jobs", "capturelake.streaming.jobs")


def find_job(name: str):
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m capturelake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    from capturelake.session import build_session

    job = find_job(args.job)
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
