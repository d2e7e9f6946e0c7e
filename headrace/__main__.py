"""Command-line interface: ``python -m headrace``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from headrace import Warehouse, ingest, session_builder
from headrace.connectors.registry import SOURCES
from headrace.jobs.registry import JOBS, parse_settings, stores_tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="headrace")
    subparsers = parser.add_subparsers(required=True)

    tables_parser = subparsers.add_parser(
        "tables",
        help="list a source's tables with their mode, keys, cursor and options",
    )
    tables_parser.add_argument("source", choices=SOURCES)
    tables_parser.set_defaults(run=_list_tables)

    ingest_parser = subparsers.add_parser(
        "ingest", help="bring destination tables up to date with what has landed"
    )
    ingest_parser.add_argument("source", choices=SOURCES)
    ingest_parser.add_argument(
        "tables", nargs="*", help="tables to load with their default settings"
    )
    ingest_parser.add_argument(
        "--config", type=Path, help="a JSON file with a list of table configurations"
    )
    ingest_parser.add_argument(
        "--landing", required=True, help="the folder of landed tables"
    )
    ingest_parser.add_argument(
        "--warehouse", required=True, help="the folder of destination tables"
    )
    ingest_parser.add_argument(
        "--micro-batches",
        type=int,
        help="stream the backlog in about this many batches",
    )
    ingest_parser.set_defaults(run=_ingest)

    subparsers.add_parser(
        "jobs", help="list the ready-made jobs and what each does"
    ).set_defaults(run=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job and show or save its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--landing", required=True, help="the folder of landed tables"
    )
    run_parser.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them; scratch space by default",
    )
    run_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    run_parser.add_argument(
        "--set",
        nargs="+",
        action="extend",
        default=[],
        metavar="NAME=VALUE",
        help="the job's dates and other settings",
    )
    run_parser.set_defaults(run=_run_job)

    options = parser.parse_args(argv)
    options.run(options)


def _list_tables(options: argparse.Namespace) -> None:
    for name, table in SOURCES[options.source].items():
        metadata = {
            "mode": table.mode,
            "keys": table.keys,
            "cursor": table.cursor,
            "options": table.options,
        }
        print(json.dumps({"table": name, **metadata}))


def _ingest(options: argparse.Namespace) -> None:
    tables = options.tables + (
        json.loads(options.config.read_text()) if options.config else []
    )
    warehouse = Warehouse(session_builder().getOrCreate(), options.warehouse)
    results = ingest(
        SOURCES[options.source],
        tables,
        options.landing,
        warehouse,
        micro_batches=options.micro_batches,
    )
    for name, progress in results.items():
        print(
            json.dumps(
                {
                    "table": name,
                    "accepted": progress.accepted,
                    "rejected": progress.rejected,
                }
            )
        )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    paths = (
        (options.landing, options.warehouse)
        if stores_tables(job)
        else (options.landing,)
    )
    try:
        settings = parse_settings(
            job, dict(setting.partition("=")[::2] for setting in options.set)
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    result_df = job(session_builder().getOrCreate(), *paths, **settings)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("headrace").setLevel(logging.INFO)
    main()
