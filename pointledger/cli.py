"""Command-line interface: `python -m pointledger JOB INPUT_DIR [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from pointledger.models import (
    anomalies,
    forecasts,
    outliers,
    points,
    propensity,
    segments,
)
from pointledger.plans import (
    audits,
    erasure,
    estimates,
    incremental,
    kpis,
    landed_files,
    lineage,
    loading,
    quality,
    rollback,
    runs,
    sheets,
    summaries,
    users,
    workbook_run,
)
from pointledger.session import build_session
from pointledger.sinks.lake import OutputRoot, Roots
from pointledger.streaming import combining, ingest, totals

JOB_MODULES = (
    *(workbook_run, sheets, landed_files, quality, loading, summaries),
    *(runs, rollback, erasure, lineage),
    *(audits, incremental, users, kpis, estimates),
    *(ingest, totals, combining),
    *(propensity, segments, forecasts, points, outliers, anomalies),
)
_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    list[str] | None: lambda text: text.split(","),
    OutputRoot: str,
    erasure.Users: str,
    date: date.fromisoformat,
}
_ZONES = ("landing", "processed", "error")


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="pointledger")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", metavar="INPUT_DIR")
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif converter := _OPTION_PARSERS.get(param.annotation):
                subparser.add_argument(flag, type=converter, default=param.default)
            for zone in _ZONES if param.annotation == OutputRoot else ():
                subparser.add_argument(
                    f"--{zone}-root", help=f"keep the {zone} zone elsewhere"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "folder", "save")
    )
    if zone_roots := {
        zone: root for zone in _ZONES if (root := options.pop(f"{zone}_root", None))
    }:
        if not options["output_root"]:
            parser.error("the root of a zone needs --output-root too")
        options["output_root"] = Roots(options["output_root"], **zone_roots)
    result_df = job(build_session(), input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
