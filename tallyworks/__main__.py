"""Command line: ``python -m tallyworks [JOB] ROOT [name=value ...]``.

Runs one job over the tables stored in ROOT and prints its result. Without a
job name the word ranking (``top_words``) runs. Parameter values are converted
to the types the job declares (a day stays text, ``k`` becomes a number). The session takes its settings from the environment, so the
same command runs locally or under ``spark-submit``.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from tallyworks.jobs import DEFAULT_JOB, all_jobs, run


def _typed(job, params: dict[str, str]) -> dict:
    """Convert ``name=value`` texts to the types the job's parameters declare."""
    signature = inspect.signature(job)
    typed = {}
    for name, text in params.items():
        annotation = str(signature.parameters[name].annotation) if name in signature.parameters else "str"
        if "int" in annotation and "str" not in annotation:
            typed[name] = int(text)
        elif "float" in annotation:
            typed[name] = float(text)
        elif annotation.startswith("bool"):
            typed[name] = text.lower() in ("1", "true", "yes")
        else:
            typed[name] = text
    return typed


def main(argv: list[str]) -> int:
    jobs = all_jobs()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        print("jobs:", ", ".join(sorted(jobs)))
        return 0
    name, rest = (argv[0], argv[1:]) if argv[0] in jobs else (DEFAULT_JOB, argv)
    root, *pairs = rest
    params = dict(pair.split("=", 1) for pair in pairs)
    spark = SparkSession.builder.appName(f"tallyworks-{name}").getOrCreate()
    result = run(spark, name, root, **_typed(jobs[name], params))
    result.show(50, truncate=False)
    return 0


def cli() -> int:
    """Console-script entry point."""
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(cli())
