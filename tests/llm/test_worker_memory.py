import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caselake.llm.tasks import map_slices


def test_worker_releases_scratch_memory_after_task(spark):
    def read_anon_rss_kb(proc_dir):
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path(proc_dir, "status").read_text())[1]
        )

    def allocate_scratch(_):
        pa.default_memory_pool().release_unused()
        proc_dir = str(Path("/proc/self").resolve())
        baseline_kb = read_anon_rss_kb(proc_dir)
        scratch = [pc.add(np.arange(1 << 17), i) for i in range(128)]
        return {
            "process": [proc_dir],
            "before": [baseline_kb],
            "scratch_kb": [len(scratch) << 10],
        }

    schema = "process string, before long, scratch_kb long"
    (worker,) = map_slices(
        spark.range(1, numPartitions=1), schema, allocate_scratch
    ).collect()
    assert read_anon_rss_kb(worker.process) - worker.before < worker.scratch_kb / 2
