"""Run feedmart's jobs, or query its models in SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from feedmart.jobs import discover_jobs, summary
from feedmart.plans.models.marts import register_models
from feedmart.session import start_session


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# Maps each optional job parameter to its CLI flag and argparse settings.
JOB_OPTIONS = {
    "warehouse_dir": (
        "--warehouse",
        {
            "help": "folder for the stored tables; without it the job starts from nothing"
        },
    ),
    "strict": (
        "--lenient",
        {
            "help": "read unconvertible values as null instead of failing",
            "action": "store_false",
        },
    ),
    "load_id": (
        "--load-id",
        {"help": "name of this load; a load that has finished is not repeated"},
    ),
    "build_id": (
        "--build-id",
        {"help": "name of this build; its finished marts are not built again"},
    ),
    "dates": (
        "--dates",
        {"help": "work on these dates only", "nargs": "+", "type": date.fromisoformat},
    ),
    "as_of": (
        "--as-of",
        {
            "help": "the time to judge by, in UTC unless it says otherwise, or now",
            "type": _parse_utc_time,
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="feedmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="Query the staging views and marts."
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(job=None)
    _add_options(sql_parser, register_models)
    for name, job in discover_jobs().items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=summary(job),
            description=inspect.getdoc(job),
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = start_session(dict(args.conf))
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    if args.job:
        result_df = args.job(spark, args.data, **options)
    else:
        register_models(spark, args.data, **options)
        result_df = spark.sql(args.statement)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param_name in inspect.signature(func).parameters:
        if param_name in JOB_OPTIONS:
            flag, kwargs = JOB_OPTIONS[param_name]
            parser.add_argument(
                flag, dest=param_name, default=argparse.SUPPRESS, **kwargs
            )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


if __name__ == "__main__":
    main()
