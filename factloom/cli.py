"""Run a built-in job from the command line: `python -m factloom --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from factloom.errors import UnknownNameError, ValidationError
from factloom.plans import (
    analysing,
    chunking,
    estimating,
    maintaining,
    querying,
    reading,
    streaming,
    transforming,
    validating,
)
from factloom.session import build_session

JOB_MODULES = (
    transforming,
    reading,
    chunking,
    validating,
    querying,
    maintaining,
    analysing,
    estimating,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameters are `spark` and `warehouse`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "warehouse"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("factloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **args)
    except (ValidationError, UnknownNameError) as error:
        raise SystemExit(f"factloom: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factloom", description="Run one job over a warehouse folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds one <table>.parquet per table"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=int if param.annotation is int else str,
                    default=param.default,
                )
    return parser
