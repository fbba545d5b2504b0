"""Run one corpus job: ``python -m faultline.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from faultline.jobs import get_module_jobs
from faultline.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="faultline.llm", description="Corpus preparation"
    )
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("faultline").getOrCreate()
    available_jobs[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
