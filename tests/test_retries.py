"""Jobs give the same results when tasks fail and are retried (as when an executor is lost)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F

    root = sys.argv[1]
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    from tallyworks.operators.indexing import dense_index
    from tallyworks.operators.ranking import top_k_frequent
    from tallyworks.sources import access_logs as logs

    @F.udf("string")
    def fail_first_attempt(value):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() == 0:
            raise RuntimeError("task lost on purpose for the test")
        return value

    lines = spark.read.parquet(f"{root}/access_lines.parquet")
    flaky = lines.withColumn("line", fail_first_attempt("line"))

    def ranking(df):
        good = logs.good_lines(df, ["request_uri"], keep=())
        return sorted(map(tuple, top_k_frequent(good, "request_uri", 100000).collect()))

    def ids(df):
        mapping = dense_index(df.select("file_name"), "file_name")
        return sorted(r[1] for r in mapping.collect())

    assert ranking(flaky) == ranking(lines)
    assert ids(flaky) == ids(lines) == list(range(lines.select("file_name").distinct().count()))
    print("same results")
    """
)


def test_task_retries_give_same_results(sf001, tmp_path):
    script = tmp_path / "retry_check.py"
    script.write_text(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, str(script), sf001], capture_output=True, text=True, timeout=600, env=env, cwd=str(tmp_path)
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert "same results" in done.stdout
