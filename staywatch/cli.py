"""Run any job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from staywatch import plans, streaming
from staywatch.session import create_session
from staywatch.settings import Settings

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose required parameters are ``spark`` and ``source``."""
    jobs = {}
    for name, member in vars(module).items():
        if inspect.isfunction(member) and not name.startswith("_"):
            parameters = inspect.signature(member).parameters.values()
            if [p.name for p in parameters if p.default is p.empty] == [
                "spark",
                "source",
            ]:
                jobs[name] = member
    return jobs


def read_settings(path: str) -> Settings:
    """Return the default settings with the overrides from a TOML file applied."""
    with open(path, "rb") as file:
        overrides = tomllib.load(file).items()
    return Settings(
        **{key: tuple(val) if isinstance(val, list) else val for key, val in overrides}
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staywatch", description=__doc__)
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    options = {
        "target": {
            "help": "folder of the stored tables, models and stream checkpoints"
        },
        "settings": {"help": "TOML file of settings to change", "type": read_settings},
        "sql": {"help": "the SQL text to answer"},
        "column": {"help": "the feature to look at"},
        "metric": {"help": "the metric by which models are ranked"},
        "built": {"help": "target of a build, whose features the model is fitted to"},
        "refit": {
            "help": "fit a new model first",
            "action": argparse.BooleanOptionalAction,
        },
    }
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", help="new folder for the result; else its start is shown"
        )
        for option in options:
            if option in inspect.signature(job).parameters:
                command.add_argument(
                    f"--{option}", default=argparse.SUPPRESS, **options[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or find_jobs()
    arguments = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    output = arguments.pop("output")
    result = job(create_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(200, truncate=40)
