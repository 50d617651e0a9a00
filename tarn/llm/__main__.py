"""Run one of the corpus jobs on a folder that holds documents.parquet and benchmark.parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarn.llm.jobs import JOBS
from tarn.session import build_session, scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and write its result to a new Parquet directory, or show its first rows."""
    jobs = {job.__name__: job for job in JOBS}
    jobs_help = "\n".join(f"{name:26}{job.__doc__}" for name, job in jobs.items())
    parser = argparse.ArgumentParser(
        "tarn.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = jobs[args.job](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
