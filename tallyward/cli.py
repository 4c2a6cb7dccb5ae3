"""Run the billing warehouse: its daily load, a single job, a stream, SQL queries or table maintenance."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from tallyward.catalog import JOBS, STREAMS, WAREHOUSE_JOBS
from tallyward.plans.daily import STAGES, compute_control_totals
from tallyward.plans.settings import build_run_from_file
from tallyward.session import build_session
from tallyward.storage.table import TARGET_FILE_BYTES
from tallyward.storage.warehouse import Warehouse
from tallyward.upkeep.compaction import compact_tables, list_tables, superseded_files
from tallyward.upkeep.retention import PURGED_TABLES, purge_inactive_patients
from tallyward.upkeep.sql_names import (
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    describe_columns,
    publish_views,
)


class UsageError(ValueError):
    """Raised when the arguments parse but are invalid for the selected job."""


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_PARSERS = {date: date.fromisoformat, datetime: moment}


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    parameters, options = _get_job_parameters(job), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parameters:
            raise UsageError(
                f"the job has no parameter {name}; it has: {', '.join(parameters) or 'none'}"
            )
        param_type, *_ = get_args(parameters[name].annotation) or [
            parameters[name].annotation
        ]
        try:
            options[name] = _PARSERS.get(param_type, param_type)(text)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return options


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _format_defaults(job: Callable) -> str:
    parameters = _get_job_parameters(job).values()
    return "".join(
        f" [{param.name}={param.default}]"
        for param in parameters
        if param.name != "warehouse_folder"
    )


def _cmd_list(arguments: Namespace) -> None:
    for heading, entries in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(f"{heading}:")
        for name, entry in entries.items():
            print(
                f"  {name:34}{inspect.getdoc(entry).splitlines()[0]}{_format_defaults(entry) if name in JOBS else ''}"
            )


def _cmd_daily(arguments: Namespace) -> None:
    run = build_run_from_file(build_session(), arguments.settings, arguments.run_time)
    run.execute(arguments.through)
    if arguments.through == STAGES[-1]:
        _show(compute_control_totals(run.warehouse))


def _cmd_job(arguments: Namespace) -> None:
    job = JOBS[arguments.name]
    options = _parse_job_options(job, arguments.set)
    if arguments.warehouse and "warehouse_folder" in _get_job_parameters(job):
        options["warehouse_folder"] = arguments.warehouse
    if not arguments.raw and not (
        arguments.warehouse and arguments.name in WAREHOUSE_JOBS
    ):
        raise UsageError(
            f"the job needs --raw{' or --warehouse' if arguments.name in WAREHOUSE_JOBS else ''}"
        )
    _write_or_show(
        job(build_session(), arguments.raw or arguments.warehouse, **options),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _cmd_sql(arguments: Namespace) -> None:
    spark = build_session()
    view_names = publish_views(
        Warehouse.at(spark, arguments.warehouse),
        arguments.silver_schema,
        arguments.gold_schema,
    )
    _write_or_show(
        (
            spark.sql(arguments.query)
            if arguments.query
            else describe_columns(spark, view_names)
        ),
        arguments.output,
    )


def _cmd_compact(arguments: Namespace) -> None:
    warehouse = Warehouse.at(build_session(), arguments.warehouse)
    compact_tables(
        warehouse, arguments.tables or list_tables(warehouse), arguments.target_bytes
    )
    _cmd_superseded(arguments)


def _cmd_superseded(arguments: Namespace) -> None:
    warehouse = Warehouse.at(build_session(), arguments.warehouse)
    for path in superseded_files(warehouse, arguments.tables or list_tables(warehouse)):
        print(path)


def _cmd_purge(arguments: Namespace) -> None:
    _show(
        purge_inactive_patients(
            Warehouse.at(build_session(), arguments.warehouse), arguments.cutoff
        )
    )
    print("These superseded files may still hold removed rows:")
    _cmd_superseded(arguments)


def _cmd_stream(arguments: Namespace) -> None:
    spark = build_session()
    stream = STREAMS[arguments.name](Warehouse.at(spark, arguments.warehouse))
    if arguments.every:
        stream.start(arguments.inbox, arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        _show(stream.catch_up(arguments.inbox))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyward", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="name all jobs, their parameters, and all streams"
    ).set_defaults(command=_cmd_list)

    daily = commands.add_parser(
        "daily", help="load the warehouse, from the hospitals' systems to the marts"
    )
    daily.add_argument(
        "--settings", required=True, help="TOML file with the folders and connections"
    )
    daily.add_argument(
        "--run-time",
        required=True,
        type=moment,
        help="repeat it to resume a run that stopped",
    )
    daily.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    daily.set_defaults(command=_cmd_daily)

    job = commands.add_parser(
        "job", help="run one job over the raw tables or a warehouse"
    )
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--raw",
        help="folder of the raw tables; without it the job reads the warehouse's silver tables",
    )
    job.add_argument(
        "--warehouse",
        help="folder for what the job stores; without it nothing outlasts the job",
    )
    job.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    job.set_defaults(command=_cmd_job)

    stream = commands.add_parser("stream", help="take in files as they arrive")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder to watch")
    stream.add_argument(
        "--warehouse", required=True, help="folder for the tables and the checkpoint"
    )
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )
    stream.set_defaults(command=_cmd_stream)

    def add_warehouse_command(
        name: str, handler: Callable[[Namespace], None], help_text: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        subparser.set_defaults(command=handler)
        return subparser

    sql = add_warehouse_command(
        "sql",
        _cmd_sql,
        "name the silver and gold tables in the catalog, and query them",
    )
    sql.add_argument("query", nargs="?", help="without it all columns are described")
    sql.add_argument("--silver-schema", default=SILVER_SCHEMA)
    sql.add_argument("--gold-schema", default=GOLD_SCHEMA)
    sql.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    compact = add_warehouse_command(
        "compact",
        _cmd_compact,
        "merge small files, and list the files that are superseded",
    )
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    for subparser in (
        compact,
        add_warehouse_command(
            "superseded", _cmd_superseded, "list the files that no table needs any more"
        ),
    ):
        subparser.add_argument(
            "tables",
            nargs="*",
            metavar="TABLE",
            help="such as silver/transactions; by default all",
        )

    purge = add_warehouse_command(
        "purge", _cmd_purge, "remove the patients who have been inactive since a day"
    )
    purge.add_argument("--cutoff", required=True, type=date.fromisoformat)
    purge.set_defaults(tables=list(PURGED_TABLES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
