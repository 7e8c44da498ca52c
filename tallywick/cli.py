"""Command-line interface: ``python -m tallywick <job> <data> [options]``.

Every public function in a ``jobs`` module is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from types import ModuleType, NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from tallywick.config import Thresholds
from tallywick.plans.baselines import jobs as baselines
from tallywick.plans.changes import jobs as changes
from tallywick.plans.features import jobs as features
from tallywick.plans.learning import jobs as learning
from tallywick.plans.quality import jobs as quality
from tallywick.plans.reports import jobs as reports
from tallywick.plans.rollups import jobs as rollups
from tallywick.plans.rules import jobs as rules
from tallywick.plans.rules.scoring import Scoring
from tallywick.session import build_session
from tallywick.sources import kafka
from tallywick.sources.log import Sink
from tallywick.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    changes, quality, rollups, baselines, features, rules, reports, learning, streaming
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(given: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``12h`` or ``7d``."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", given)):
        raise ValueError(given)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def thresholds(given: str) -> Thresholds:
    """Parse a JSON object of overrides to the default rule thresholds."""
    return Thresholds(**json.loads(given))


def sink(given: str) -> Sink:
    """Parse a sink spec: ``kafka:<topic>``, or just ``kafka`` for CDC messages, which carry their own topic."""
    sink_type, _, topic = given.partition(":")
    if sink_type != "kafka":
        raise ValueError(given)
    return partial(kafka.publish, topic=topic or None)


_OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Thresholds: thresholds,
    Sink: sink,
}


def parse(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS
) -> tuple[argparse.Namespace, dict[str, Any]]:
    """Parse the command line and return the namespace and the keyword arguments for the selected job."""
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        for option, option_type in _get_option_types(job).items():
            _add_option(subparser, option, option_type)

    args = parser.parse_args(arguments)
    job = jobs[args.job]
    options = {
        name: getattr(args, name) for name in _get_option_types(job) if name in args
    }
    if "scoring" in inspect.signature(job).parameters:
        scoring_fields = [
            field.name for field in dataclasses.fields(Scoring) if field.name in options
        ]
        options["scoring"] = Scoring(
            **{name: options.pop(name) for name in scoring_fields}
        )
    return args, options


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    args, options = parse(arguments, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywick").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _get_option_types(job: Job) -> dict[str, Any]:
    """Map a job's option names to their types. The masking key is excluded: it belongs in the Spark config."""
    hints = typing.get_type_hints(job)
    if hints.pop("scoring", None):
        hints |= typing.get_type_hints(Scoring)
    excluded = ("spark", "data_dir", "masking_key", "return")
    return {
        name: option_type for name, option_type in hints.items() if name not in excluded
    }


def _add_option(parser: argparse.ArgumentParser, name: str, kind: Any) -> None:
    is_optional = isinstance(kind, UnionType) or typing.get_origin(kind) is typing.Union
    if is_optional:
        kind = next(
            member for member in typing.get_args(kind) if member is not NoneType
        )
    if kind is bool:
        argument_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        (element_type,) = typing.get_args(kind)
        argument_kwargs = {
            "nargs": "+",
            "type": _OPTION_PARSERS.get(element_type, element_type),
        }
    else:
        converter = _OPTION_PARSERS.get(kind, kind)

        def value(given: str) -> Any:
            return None if is_optional and given == "none" else converter(given)

        argument_kwargs = {
            "type": value,
            "metavar": {timedelta: "DURATION", Thresholds: "JSON"}.get(kind),
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **argument_kwargs
    )
