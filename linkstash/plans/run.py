"""Run one job over a store folder and write its result as Parquet.

    python -m linkstash.plans.run JOB STORE_DIR OUT_DIR [--master local[8]]

``JOB`` is a name from ``linkstash.plans.catalog.JOBS``. On a cluster, run it through
``spark-submit`` so the cluster's settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse

from linkstash.plans.catalog import JOBS
from linkstash.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("store_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    if args.master:
        spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.store_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
