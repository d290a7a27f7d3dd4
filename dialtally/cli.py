"""Build a scorecard from five CSV exports, or run any job on a directory of raw tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dialtally.catalog import discover_jobs
from dialtally.functions.numbers import parse_count, parse_decimal_count, parse_integer
from dialtally.functions.times import CALL_TIME_FORMATS
from dialtally.period import Period
from dialtally.plans.scorecard_jobs import (
    publish_leaderboard,
    publish_scorecard_from_exports,
)
from dialtally.session import build_session
from dialtally.sources.exports import COLUMN_HEADERS, KINDS
from dialtally.sources.files import join_path
from dialtally.sources.reports import FORMATS, publish
from dialtally.sources.tables import SCHEMAS

# Spark error conditions for a missing path and for an export missing a column header.
_INPUT_ERRORS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")
_COUNT_PARSERS = {
    "digits": parse_count,
    "decimal": parse_decimal_count,
    "signed": parse_integer,
}


def _parse_header_mapping(text: str) -> tuple[str, str]:
    column, _, header = text.partition("=")
    if column not in COLUMN_HEADERS or not header:
        raise argparse.ArgumentTypeError(
            f"write COLUMN=HEADING with one of {', '.join(COLUMN_HEADERS)}"
        )
    return column, header


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dialtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    scorecard = subparsers.add_parser(
        "scorecard", help="write a scorecard from five CSV exports"
    )
    for kind in KINDS:
        scorecard.add_argument(f"--{kind}", nargs="+", required=True, metavar="PATH")
    scorecard.add_argument(
        "--aliases", metavar="PATH", help="CSV headed old_login,new_login"
    )
    scorecard.add_argument(
        "--nicknames", metavar="PATH", help="CSV headed nickname,first_name"
    )
    scorecard.add_argument(
        "--heading",
        type=_parse_header_mapping,
        action="append",
        default=[],
        metavar="COLUMN=HEADING",
        help="a heading that differs in your exports",
    )
    scorecard.add_argument(
        "--merge-aliases",
        action="store_true",
        help="add up the logins of a renamed agent",
    )
    scorecard.add_argument(
        "--time-format",
        action="append",
        metavar="LAYOUT",
        help="a layout of the calls' times, such as 'M/d/yyyy h:mm AM', instead of the usual ones",
    )
    scorecard.add_argument(
        "--counts",
        choices=_COUNT_PARSERS,
        default="digits",
        help="read counts of one to nine digits, also those saved as 5.0, or any whole number",
    )
    scorecard.set_defaults(command=_run_scorecard)

    run = subparsers.add_parser(
        "run", help="run a job on a folder of raw Parquet tables"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, metavar="FOLDER")
    run.add_argument("--format", choices=FORMATS, default="parquet")
    run.set_defaults(command=_run_job)

    for subparser in (scorecard, run):
        subparser.add_argument(
            "--start", required=subparser is scorecard, metavar="YYYY-MM-DD"
        )
        subparser.add_argument(
            "--end", required=subparser is scorecard, metavar="YYYY-MM-DD"
        )
        subparser.add_argument("--output", required=True, metavar="FOLDER")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _read_lookup_table(spark: SparkSession, table: str, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], SCHEMAS[table]).limit(0)
    lookup = spark.read.csv(
        path, SCHEMAS[table], header=True, escape='"', enforceSchema=False
    )
    lookup = lookup.dropna().distinct()
    duplicate = lookup.groupBy(lookup.columns[0]).count().where("count > 1").first()
    if duplicate:
        raise ValueError(f"{path} gives {duplicate[0]!r} more than one replacement")
    return lookup


def _run_scorecard(options: argparse.Namespace) -> None:
    period = Period.parse(options.start, options.end)
    spark = build_session()
    report = publish_scorecard_from_exports(
        spark,
        {kind: getattr(options, kind) for kind in KINDS},
        options.start,
        options.end,
        _read_lookup_table(spark, "login_aliases", options.aliases),
        _read_lookup_table(spark, "nicknames", options.nicknames),
        options.output,
        dict(options.heading),
        options.merge_aliases,
        options.time_format or CALL_TIME_FORMATS,
        _COUNT_PARSERS[options.counts],
    )
    publish_leaderboard(report, period, options.output)
    for name in ("agent_scorecard", "agent_leaderboard"):
        print(join_path(options.output, period.stamp(name)))


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if "output_dir" in job_params else {}
    if options.start or options.end:
        if "period" not in job_params:
            raise ValueError(f"{options.job} takes no period")
        if not (options.start and options.end):
            raise ValueError("Give both --start and --end")
        job_kwargs["period"] = Period.parse(options.start, options.end)
    spark = build_session()
    output_path = join_path(options.output, "results", options.job)
    publish(job(spark, options.data, **job_kwargs), output_path, options.format)
    print(output_path)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its output paths."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))
    except PySparkException as error:
        if error.getCondition() not in _INPUT_ERRORS:
            raise
        parser.error(str(error))
