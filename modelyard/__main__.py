"""Run a job from the command line: ``python -m modelyard JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from modelyard import plans
from modelyard.session import build_session
from modelyard.sources.folders import OUTPUT_DIR_KEY, scratch_scope

Jobs = Mapping[str, Callable[[SparkSession, str], DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions with signature ``(spark, data_dir)``, excluding ``read_*``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith(("_", "read_"))
    }


def discover_jobs() -> Jobs:
    """Import every module in the ``plans`` package and return its jobs."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return collect_jobs(*(importlib.import_module(module.name) for module in modules))


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job and write its result to ``<output>/result``, alongside the job's other outputs."""
    jobs = jobs or discover_jobs()
    jobs_help = "\n".join(
        f"  {name:<28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "modelyard",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder that every executor can write to")
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit has not set one"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    spark = build_session(args.job, args.master, {OUTPUT_DIR_KEY: args.output})
    with scratch_scope(spark):
        jobs[args.job](spark, args.data_dir).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
