"""Command-line interface. See `python -m clickspark --help`."""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickspark.jobs import (
    features,
    imported_model,
    loading,
    reports,
    staged,
    steps,
    streams,
    training,
    upkeep,
)
from clickspark.plans.prediction import RECIPES, build_recipe, submit_deliveries
from clickspark.session import session_builder
from clickspark.sources.csv_records import LoadedClicks
from clickspark.sources.submission import submission_path
from clickspark.sources.tables import Workspace

_JOB_MODULES = (
    loading,
    staged,
    features,
    training,
    imported_model,
    reports,
    upkeep,
    streams,
    steps,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    if arguments.command == "run":
        arg_spec = inspect.getfullargspec(get_jobs()[arguments.job])
        unknown = _get_job_options(arguments).keys() - arg_spec.args
        if unknown and not arg_spec.varkw:
            parser.error(f"{arguments.job} does not take {', '.join(sorted(unknown))}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickspark").setLevel(logging.INFO)
    builder = session_builder(arguments.master).config(map=dict(arguments.conf))
    arguments.action(builder.getOrCreate(), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = get_jobs()[arguments.job](
        spark, arguments.data_dir, **_get_job_options(arguments)
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _get_job_options(arguments: argparse.Namespace) -> dict[str, Any]:
    options = {name: _value(text) for name, text in arguments.set}
    return (
        {**options, "work_dir": arguments.work_dir} if arguments.work_dir else options
    )


def _value(text: str) -> Any:
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return dt.date.fromisoformat(text)
    return text if re.fullmatch(r"[a-z_]+", text) else ast.literal_eval(text)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _submit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    model_options = {name: _value(text) for name, text in arguments.set}
    if arguments.snapshots and arguments.model == "pooled":
        model_options["snapshots"] = True
    workspace = Workspace(spark, arguments.work_dir)
    submit_deliveries(
        build_recipe(arguments.model, **model_options),
        LoadedClicks.labelled(workspace, arguments.iso_times).load_files(
            arguments.labelled_csv
        ),
        LoadedClicks.scoring(workspace, arguments.iso_times).load_files(
            arguments.scoring_csv
        ),
        workspace,
        arguments.skip_rows,
        arguments.max_rows,
    )
    print(submission_path(workspace))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickspark", description="Click-log jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    kv_options = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a session setting", **kv_options)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument("job", choices=list(get_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--work-dir", help="where the job keeps its tables between runs")
    run.add_argument(
        "--output", help="a new folder for the result; otherwise its top is printed"
    )
    run.add_argument(
        "--set", help="a job argument, a word, date or Python literal", **kv_options
    )
    run.set_defaults(action=_run)

    submit = commands.add_parser("submit", help="go from CSV files to the submission")
    submit.add_argument("labelled_csv", help="a file, folder or pattern")
    submit.add_argument("scoring_csv", help="a file, folder or pattern")
    submit.add_argument(
        "work_dir", help="where features, model and submission are kept"
    )
    submit.add_argument("--model", choices=list(RECIPES), default="pooled")
    submit.add_argument(
        "--skip-rows", type=int, default=0, help="labelled records to pass over"
    )
    submit.add_argument(
        "--max-rows", type=int, help="labelled records to use; all by default"
    )
    submit.add_argument(
        "--snapshots", action="store_true", help="store after each pooled feature"
    )
    submit.add_argument(
        "--iso-times", action="store_true", help="admit a T and fractions"
    )
    submit.add_argument(
        "--set", help="a choice of the model, such as predictors", **kv_options
    )
    submit.set_defaults(action=_submit)
    return parser
