"""CLI entry point: ``python -m tablewright JOB DATA_DIR [options]``. Lists the jobs when run without arguments."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tablewright import plans, streaming
from tablewright.session import build_session

# Parsers for a job's keyword-only parameters, by type annotation. Other types are available to Python callers only.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions taking ``(spark, data_dir)`` in ``modules`` (default: ``plans`` and ``streaming``)."""
    modules = modules or [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword-only parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB")
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            help="store the result as Parquet at this new path instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            type_name = parameter.annotation.removesuffix(" | None")
            if parameter.kind is not parameter.KEYWORD_ONLY:
                continue
            if type_name == "bool":
                subparser.add_argument(option, action="store_true")
            elif converter := _OPTION_TYPES.get(type_name):
                subparser.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    if not options:
        parser.print_help()
        return
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
