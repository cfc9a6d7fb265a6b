"""Stream jobs on a small made-up landing folder: replays, restarts and the
database sink.  All log lines here are made up for the tests."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

from orderyard.session import configure

LINE = "Fri Mar  1 13:{m:02d}:00 UTC 2024|20240301|{ts}|{p}|9|{q}|2.00|{a}"


def land(root: str, files: int = 6, lines: int = 5) -> str:
    """Write landed files under yyyymmdd=/hour=/file_name=/ folders."""
    for f in range(files):
        name = f"orders-{f:02d}.log"
        folder = os.path.join(root, "yyyymmdd=20240301", f"hour={13 + f % 2}",
                              f"file_name={name}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w") as out:
            for i in range(lines):
                ts = 1709298000 + 60 * (f * lines + i)
                out.write(LINE.format(m=i, ts=ts, p=1 + i % 2, q=i + 1,
                                      a=f"{2 * (i + 1)}.00") + "\n")
            out.write("junk line\n")
    return root


def test_landed_files_are_listed_by_few_tasks(spark, tmp_path):
    configure(spark)
    landing = land(str(tmp_path / "landing"), files=80, lines=1)
    context = spark.sparkContext
    context.setJobGroup("listing", "list landed files")
    try:
        assert "file_name" in spark.read.text(landing).columns
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks
             for job in tracker.getJobIdsForGroup("listing")
             for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and sum(tasks) <= 32
