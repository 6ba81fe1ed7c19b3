"""Run one job from the command line and write its result as parquet.

    python -m placestat mapping.classify_share_of_max --data /data/exports --out /data/out/classes

or, on a cluster, with the package shipped as a zip::

    spark-submit --py-files placestat.zip --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        placestat/__main__.py mapping.classify_share_of_max --data /data/exports --out /data/out/classes

The job is named ``<module>.<function>`` after its place in
``placestat.plans`` (for example ``load.load_star_schema``,
``resolution.resolve_location_codes``, ``mapping.build_rate_map``,
``clustering.cluster_locations``, ``reports.full_refresh``); it is called
with the session and the data folder.  Jobs that keep tables write them below
``spark.checkpoint.dir``, which must name a folder every executor reaches.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placestat.session import build_session


def resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function ``placestat.plans.<module>.<function>``."""
    module_name, _, func_name = name.rpartition(".")
    if not module_name or func_name.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function>, not {name!r}")
    try:
        module = importlib.import_module(f"placestat.plans.{module_name}")
    except ModuleNotFoundError as err:
        raise SystemExit(f"no job module placestat.plans.{module_name}") from err
    job = getattr(module, func_name, None)
    if not callable(job):
        raise SystemExit(f"no job {func_name} in placestat.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="placestat", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. mapping.slice_max")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="new folder for the result parquet")
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    spark = build_session(app_name=f"placestat {args.job}")
    job(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
