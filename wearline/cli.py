"""Command-line interface to list jobs, run a single job or the full pipeline, and restore a previous result."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline import plans, streaming
from wearline.models.experiment import Design
from wearline.models.search import Budget
from wearline.plans.full_run import STAGES, FullRun
from wearline.session import build_session
from wearline.sources.folders import join_path
from wearline.sources.release import restore
from wearline.sources.writers import write_csv, write_report, write_table

WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_report}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "restore":
        restore(spark, args.path)
        return
    result_df = (
        _run_stages(spark, args)
        if args.command == "run"
        else _run_job(spark, jobs[args.name], args)
    )
    result_df.show(args.show, truncate=False)


def _run_stages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pipeline = FullRun(
        spark,
        args.input,
        args.output,
        _build_budget(args),
        _build_design(args, Design()),
    )
    return pipeline.run_stage(args.only) if args.only else pipeline.run(args.stop_after)


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> DataFrame:
    available_kwargs = {
        "output_dir": args.output,
        "budget": _build_budget(args),
        "unit_id": args.unit,
        "model_dir": args.models,
    }
    job_params = inspect.signature(job).parameters
    if "design" in job_params:
        available_kwargs["design"] = _build_design(args, job_params["design"].default)
    result_df = job(
        spark,
        args.input,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in job_params
        },
    )
    if args.save:
        return WRITERS[args.save](
            result_df, join_path(args.output, "results", f"{args.name}.{args.save}")
        )
    return result_df


def _build_budget(args: argparse.Namespace) -> Budget:
    return Budget(args.candidates, args.tree_factor, args.survivor_share)


def _build_design(args: argparse.Namespace, default_config: Design) -> Design:
    overrides = {
        "excluded_features": args.exclude,
        "test_share": args.test_share,
        "seed": args.seed,
    }
    return dataclasses.replace(
        default_config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--input", required=True, help="folder of input tables")
    common_parser.add_argument("--output", required=True, help="folder for results")
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    training_group = common_parser.add_argument_group("training")
    training_group.add_argument(
        "--candidates", type=int, help="try only so many settings; all by default"
    )
    training_group.add_argument(
        "--tree-factor",
        type=float,
        default=1.0,
        help="grow only this share of the trees",
    )
    training_group.add_argument(
        "--survivor-share",
        type=float,
        default=1.0,
        help="share of settings kept after each fold",
    )
    training_group.add_argument(
        "--exclude", nargs="*", metavar="FEATURE", help="features to leave out"
    )
    training_group.add_argument(
        "--test-share", type=float, help="share of the units to hold out"
    )
    training_group.add_argument(
        "--seed", type=int, help="seed for drawing the held-out units"
    )

    parser = argparse.ArgumentParser(
        prog="wearline", description="Predictive maintenance for CNC fleets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job"
    )
    job_parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs that 'list' prints"
    )
    job_parser.add_argument(
        "--save",
        choices=WRITERS,
        help="also write the whole result under OUTPUT/results",
    )
    job_parser.add_argument(
        "--unit", type=int, help="the unit to look up, for a trajectory"
    )
    job_parser.add_argument(
        "--models",
        metavar="FOLDER",
        help="folder with exported or saved models, for a job that scores",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run or resume all stages"
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stop-after", choices=STAGES, help="go no further than this stage"
    )
    stage_group.add_argument(
        "--only", choices=STAGES, help="run just this stage, even if it is finished"
    )

    restore_parser = subparsers.add_parser(
        "restore", help="put back the result that a job replaced last"
    )
    restore_parser.add_argument("path", help="the table, model or report")
    restore_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    return parser
