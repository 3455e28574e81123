"""Run one job on a directory of corpus tables and show the result or write it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from subledger.llm import jobs
from subledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected corpus job."""
    parser = argparse.ArgumentParser(
        prog="python -m subledger.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", help="new folder to write the rows to")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(options.master)
    df = getattr(jobs, options.job)(spark, options.data)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


if __name__ == "__main__":
    main()
