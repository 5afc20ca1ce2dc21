"""Subcommands that run any `(spark, data_dir)` function by name, exposing its keyword defaults as settings."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripmill.commands.declaring import DATA_OPTION, NAMESPACE_OPTION, Option, command
from tripmill.ingestion import api_trips, books, landed_lines
from tripmill.models import demand, durations, fares, networks
from tripmill.plans import (
    deliveries,
    dimensions,
    fact,
    inferred_api,
    interval_jobs,
    mart,
    players,
    publication,
    table_layouts,
    warehouse,
)
from tripmill.quality import audits, profiles, trip_checks
from tripmill.reports import (
    api_feeds,
    estimates,
    green_topic,
    raw_trips,
    revenue,
    zones,
)
from tripmill.sinks.tables import replace_table
from tripmill.streaming import audits as topic_audits
from tripmill.streaming import (
    borough_revenue,
    pass_through,
    publishing,
    sessions,
    window_jobs,
)
from tripmill.workspace import checkpoint

DatasetFunction = Callable[..., DataFrame]


def _discover_dataset_functions(*modules: ModuleType) -> dict[str, DatasetFunction]:
    """Return the `(spark, data_dir)` functions defined in `modules`, excluding private helpers and `read_*` functions."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def _get_keyword_defaults(function: DatasetFunction) -> dict[str, object]:
    return dict(function.__kwdefaults__ or {})


_DATASET_FUNCTIONS = {
    **_discover_dataset_functions(
        api_trips, books, inferred_api, landed_lines, publication
    ),
    **_discover_dataset_functions(
        deliveries,
        dimensions,
        fact,
        interval_jobs,
        mart,
        players,
        table_layouts,
        warehouse,
    ),
    **_discover_dataset_functions(
        borough_revenue, pass_through, publishing, sessions, window_jobs
    ),
    **_discover_dataset_functions(audits, profiles, trip_checks, topic_audits),
    **_discover_dataset_functions(
        api_feeds, estimates, green_topic, raw_trips, revenue, zones
    ),
    **_discover_dataset_functions(demand, durations, fares, networks),
}

# Jobs write their own tables to a namespace; reports do not.
JOBS = {
    name: function
    for name, function in _DATASET_FUNCTIONS.items()
    if "namespace" in _get_keyword_defaults(function)
}
REPORTS = {
    name: function for name, function in _DATASET_FUNCTIONS.items() if name not in JOBS
}

SETTINGS_OPTION = Option(
    "--set",
    "change defaults; lists take commas",
    nargs="+",
    default=[],
    metavar="KEY=VALUE",
)


def _format_functions_help(functions: Mapping[str, DatasetFunction]) -> str:
    """Build help text listing each function's default settings and docstring summary."""
    entries = []
    for name, function in sorted(functions.items()):
        settings = " ".join(
            f"{key}={value!r}"
            for key, value in _get_keyword_defaults(function).items()
            if key != "namespace"
        )
        entries.append(
            f"  {name} {settings}".rstrip()
            + f"\n      {function.__doc__.splitlines()[0]}"
        )
    return "NAME is one of:\n" + "\n".join(entries)


@command(
    Option("name", "see below", choices=JOBS, metavar="NAME"),
    DATA_OPTION,
    NAMESPACE_OPTION,
    SETTINGS_OPTION,
    details=_format_functions_help(JOBS),
)
def run(spark: SparkSession, args: Namespace) -> bool | None:
    """Run a job that builds tables from a raw dataset, and preview its result."""
    job = JOBS[args.name]
    settings = _parse_overrides(_get_keyword_defaults(job), args.set) | {
        "namespace": args.namespace
    }
    result_df = job(spark, args.data, **settings)
    if "passed" not in result_df.columns:
        result_df.show(truncate=False)
        return None
    checks_df = checkpoint(result_df)
    checks_df.show(checks_df.count(), truncate=False)
    return checks_df.filter("NOT passed").isEmpty()


@command(
    Option("name", "see below", choices=REPORTS, metavar="NAME"),
    DATA_OPTION,
    SETTINGS_OPTION,
    Option("--table", "store all rows in this table"),
    details=_format_functions_help(REPORTS),
)
def report(spark: SparkSession, args: Namespace) -> bool | None:
    """Run a report, check, audit or model, and save or preview its result. A check passes if it returns no rows."""
    function = REPORTS[args.name]
    result_df = function(
        spark, args.data, **_parse_overrides(_get_keyword_defaults(function), args.set)
    )
    if args.table:
        result_df = replace_table(result_df, args.table)
    else:
        result_df.show(truncate=False)
    return result_df.isEmpty() if args.name.startswith("check_") else None


def _parse_overrides(
    defaults: Mapping[str, object], assignments: Sequence[str]
) -> dict[str, object]:
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"there is no setting {name!r}; the settings are {sorted(defaults)}"
            )
        try:
            overrides[name] = _coerce_to_default_type(defaults[name], raw_value)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return overrides


def _coerce_to_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, bool):
        if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"{raw_value!r} is neither true nor false")
        return raw_value.lower() == "true"
    if isinstance(default, tuple):
        return tuple(raw_value.split(",")) if raw_value else ()
    return type(default)(raw_value) if isinstance(default, (int, float)) else raw_value


COMMANDS = (run, report)
