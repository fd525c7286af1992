"""Command-line interface for launching the session job or running a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stitchwork import launcher
from stitchwork.plans import (
    analysis,
    conformance,
    decoding,
    deployment,
    ingestion,
    loading,
    merging,
    protection,
    quality,
    quote_sessions,
)

_PLAN_MODULES = (
    quote_sessions,
    deployment,
    ingestion,
    decoding,
    merging,
    loading,
    protection,
    conformance,
    quality,
    analysis,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def session_builder(app_name: str = "stitchwork") -> SparkSession.Builder:
    """Return a SparkSession builder with recommended settings. Jobs also run without them."""
    return (
        SparkSession.builder.appName(app_name).config(
            "spark.sql.session.timeZone", "UTC"
        )
        # Encryption and type conversion are CPU-heavy, so even small partitions are worth a task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # Recording the call site of every column makes wide plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_jobs()[options.job](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="stitchwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    launcher.add_commands(subparsers)
    subparsers.add_parser("list", help="describe the ready-made jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of quote tables"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="new folder for the result; by default some rows are shown"
    )
    options = parser.parse_args(argv)

    if options.command == "list":
        for name, job in jobs.items():
            summary = inspect.getdoc(job).partition("\n\n")[0].replace("\n", " ")
            print(f"{name}: {summary}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stitchwork").setLevel(logging.INFO)
    options.action(session_builder().getOrCreate(), options)
