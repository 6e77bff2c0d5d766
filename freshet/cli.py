"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from freshet.errors import FreshetError
from freshet.plans import (
    datasets,
    end_to_end,
    evaluation,
    features,
    flood_training,
    ingest,
    labelling,
    maintenance,
    quality,
    risk_training,
    scoring,
    versions,
)
from freshet.runtime.session import get_spark_session
from freshet.streaming import floods, rain, requests, retraining

log = logging.getLogger("freshet")

_JOB_MODULES = (
    ingest,
    labelling,
    quality,
    features,
    datasets,
    flood_training,
    risk_training,
    scoring,
    evaluation,
    versions,
    maintenance,
    end_to_end,
    rain,
    floods,
    requests,
    retraining,
)
_PARSERS = {int: int, float: float, datetime.date: datetime.date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions defined in ``modules`` that take ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "freshet", description="Flood-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, input_dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(
            input_dir_param.name, help="the folder that holds the input"
        )
        for option in options:
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_PARSERS.get(option.annotation, str),
                required=required,
                default=None if required else option.default,
                help=(
                    None
                    if required or option.default is None
                    else "default: %(default)s"
                ),
            )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, output_dir, show_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_spark_session(f"freshet {job_name}")
    try:
        result = discover_jobs(modules)[job_name](spark, **options)
    except FreshetError as error:
        log.error("%s stopped: %s", job_name, error)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
        result = spark.read.schema(result.schema).parquet(output_dir)
    if show_rows:
        result.show(show_rows, truncate=False)
    return 0
