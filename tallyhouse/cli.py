"""Command-line interface. Exits with status 1 on a failed quality gate or missing input, so that a scheduler stops."""

from __future__ import annotations

import argparse
import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyhouse import commands
from tallyhouse.datasets import DATASETS
from tallyhouse.plans.bronze import utc_now
from tallyhouse.plans.runs import RunRejectedError
from tallyhouse.plans.star import ENTITIES
from tallyhouse.quality.gate import GateFailedError
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import get_or_create_session
from tallyhouse.settings import Settings
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.tables import Table

log = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job", None)
    if job is None:
        print("\n".join(f"{name:34}{query.__doc__}" for name, query in QUERIES.items()))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark_settings = {}
    if "settings" in args:
        args["settings"] = Settings.load(args["settings"])
        spark_settings = args["settings"].spark
    try:
        summary = job(get_or_create_session(settings=spark_settings), **args)
    except (
        GateFailedError,
        RunRejectedError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    if summary is not None:
        print(json.dumps(summary, indent=2, default=str))
    return 0


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a query on a lakehouse or a folder of Parquet tables; show its first rows or write them all."""
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _compact_table(spark: SparkSession, path: str) -> commands.CommandSummary:
    """Compact a stored table, and list the folders that a retention job may now remove."""
    table = Table(spark, path)
    return {
        "partitions_compacted": compact(table),
        "unused_folders": table.unused_folders(),
    }


def _parse_run_id(text: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", text, re.ASCII):
        raise argparse.ArgumentTypeError(
            "a run id names folders, so it must be a plain word"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build and query the payment audit lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_command_with_settings(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument(
            "--settings",
            required=True,
            metavar="FILE",
            help="the deployment's TOML file",
        )
        return subparser

    def add_stage_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = add_command_with_settings(name, job)
        subparser.add_argument(
            "--run-id",
            type=_parse_run_id,
            required=True,
            help="the same for all stages of a run",
        )
        return subparser

    default_run_id = f"run-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    refresh = add_command_with_settings("refresh", commands.refresh_all)
    refresh.add_argument(
        "--run-id",
        type=_parse_run_id,
        default=default_run_id,
        help="that of a stopped run, to resume it",
    )

    add_stage_command("land", commands.land_files)
    bronze = add_stage_command("bronze", commands.load_bronze)
    bronze.add_argument("dataset", choices=DATASETS)
    bronze.add_argument(
        "--append", action="store_true", help="add to the table instead of replacing it"
    )
    add_stage_command("silver", commands.build_silver)
    add_stage_command("merge", commands.merge_load)
    add_stage_command("satellites", commands.build_satellites)
    gate = add_stage_command("gate", commands.check_table)
    gate.add_argument("gate", help="a built-in gate, or one that the settings declare")
    gate.add_argument(
        "--table", metavar="PATH", help="the table to check instead of the gate's own"
    )
    add_stage_command("gold", commands.build_gold).add_argument(
        "--entities", nargs="+", choices=ENTITIES, default=list(ENTITIES)
    )
    add_stage_command("serve", commands.serve_gold)
    add_stage_command("score", commands.score_risk)
    add_stage_command("replay", commands.replay_run).add_argument(
        "target", help="the root of the rebuilt tables"
    )

    stream = add_command_with_settings("stream", commands.run_stream)
    stream.add_argument("stream", choices=commands.STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    add_command("compact", _compact_table).add_argument("path")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    subparsers.add_parser("queries", help="List the queries and what they are for.")
    return parser
