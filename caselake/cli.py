"""Run data lake jobs from the command line. Paths may be on any file system Spark supports."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caselake.functions.parsing import DAY_FIRST_FORMATS
from caselake.jobs import predict
from caselake.jobs.analysis import run_analysis
from caselake.jobs.backfill import run_backfill
from caselake.jobs.combine import read_simulated, run_combine, run_harmonize
from caselake.jobs.compact import DEFAULT_TARGET_BYTES, run_compaction
from caselake.jobs.etl import run_etl, run_etl_with_database
from caselake.jobs.ingest import IngestSummary, run_ingest
from caselake.jobs.publish import FILE_FORMATS, PREVIEW_ROWS, run_publish
from caselake.jobs.reports import REPORTS, ReportInputs, run_report
from caselake.jobs.serve import build_manifest, discover_manifest, run_serve
from caselake.jobs.upsert import run_upsert
from caselake.jobs.workflow import Feed, Zones, run_workflow
from caselake.ml.scorecard import STANDARD_SCORECARD, Scorecard
from caselake.sources.catalog import FileTable, describe_columns
from caselake.sources.database import Database
from caselake.sources.http_feed import PagedFeed
from caselake.sources.lake import read_trusted
from caselake.sources.raw_zone import NO_EXTRA_FIELDS, read_snapshots
from caselake.storage import Location
from caselake.streaming import cases, records, trusted
from caselake.streaming.runner import StreamSettings

PASSWORD_VARIABLE = "CASELAKE_DB_PASSWORD"
# Exit code for an ingestion with failed pages. Successful pages are still written and logged.
EXIT_CODE_INCOMPLETE = 3

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "landing": {"help": "root that holds raw/, control/ and error_logs/"},
    "raw": {"help": "folder or glob of JSON snapshots"},
    "trusted": {"help": "the trusted table"},
    "combined": {"help": "the combined table"},
    "output": {"help": "where the result goes"},
    "trusted-zone": {"help": "root of the trusted zone"},
    "refined-zone": {"help": "root of the refined zone"},
    "municipalities": {"help": "Parquet table of the official municipalities"},
    "case-sketches": {"help": "the table that the report of that name wrote"},
    "extra-fields": {
        "help": "further raw fields as DDL, or '' for none; saves discovering them"
    },
    "feed-url": {
        "help": "feed address, with {page}, or {offset} and {limit}, if it is paged"
    },
    "page-size": {
        "type": int,
        "default": PagedFeed.page_size,
        "help": "records to ask for",
    },
    "responses": {"help": "Parquet folder of recorded feed responses"},
    "jdbc-url": {
        "help": f"database address; the password is read from ${PASSWORD_VARIABLE}"
    },
    "jdbc-user": {"help": "database login"},
    "jdbc-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "Spark JDBC option",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "parallel feed or database connections",
    },
    "case-table": {"default": "cases", "help": "database table of reported cases"},
    "simulated-table": {
        "default": "simulated_cases",
        "help": "database table of simulated cases",
    },
    "run-id": {"help": "name of this run; give it again to resume"},
    "model": {"help": "where the fitted model is saved"},
    "scorecard": {"help": "JSON file with a given model's points and category numbers"},
    "exports": {"help": "root of the folders of exported predictions"},
    "manifest": {
        "help": "Parquet table of expected files: folder, list_pos, file_name"
    },
    "file": {"action": "append", "metavar": "FOLDER/NAME", "help": "an expected file"},
    "name": {"help": "table name; `publish` adds _<format> to it"},
    "path": {"help": "folder of existing files"},
    "format": {"help": "csv, json, parquet, or another source that is installed"},
    "schema": {"help": "column names and types as DDL"},
    "partition-by": {
        "nargs": "+",
        "default": (),
        "help": "columns that name the subfolders",
    },
    "file-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "such as header=false",
    },
    "formats": {
        "nargs": "+",
        "default": FILE_FORMATS,
        "help": "file formats to publish",
    },
    "cluster-by": {"nargs": "+", "default": (), "help": "columns to sort each file by"},
    "date-formats": {
        "nargs": "+",
        "default": (),
        "help": "Spark patterns to try after ISO",
    },
    "target-bytes": {
        "type": int,
        "default": DEFAULT_TARGET_BYTES,
        "help": "wanted file size",
    },
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "cut-off time of the report on changes",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last day of notification",
    },
    "checkpoint": {"help": "where the stream remembers its progress"},
    "interval": {
        "help": "keep running at this pace, such as '5 minutes', instead of stopping"
    },
    "max-batch-bytes": {"type": int, "default": StreamSettings.max_batch_bytes},
    "ids-per-range": {
        "type": int,
        "default": cases.IDS_PER_RANGE,
        "help": "cases stored together",
    },
    "error-log": {"help": "log of failed responses"},
    "quarantine": {"help": "table of invalid records"},
    "tallies": {"help": "table of daily scoring tallies"},
}
_PARSING_OPTIONS = ("extra-fields", "date-formats")
_FEED_OPTIONS = ("feed-url", "page-size", "responses")
_JDBC_OPTIONS = ("jdbc-user", "jdbc-option", "connections")
_STREAM_OPTIONS = ("interval", "max-batch-bytes")
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def _register_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, required, optional))
        return handler

    return register


@_register_command("landing", optional=(*_FEED_OPTIONS, "connections"))
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest feed responses into the raw zone and write control and error records."""

    def report_summary(summary: IngestSummary) -> None:
        print(json.dumps({"success": summary.success, **asdict(summary)}))
        if not summary.success:
            raise SystemExit(EXIT_CODE_INCOMPLETE)

    run_ingest(_build_feed(args)(spark), args.landing, report_summary)


@_register_command(
    "raw",
    "trusted",
    optional=(*_PARSING_OPTIONS, "jdbc-url", *_JDBC_OPTIONS, "case-table"),
)
def etl(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the trusted table and optionally append the rows to a database table."""
    paths = (args.raw, args.trusted)
    options = {
        "extra_fields": _parse_extra_fields(args),
        "extra_date_formats": args.date_formats,
    }
    if args.jdbc_url:
        run_etl_with_database(
            spark, *paths, _build_database(args), args.case_table, **options
        )
    else:
        run_etl(spark, *paths, **options)


@_register_command(
    "trusted", "jdbc-url", "combined", optional=(*_JDBC_OPTIONS, "simulated-table")
)
def combine(spark: SparkSession, args: Arguments) -> None:
    """Union the trusted table and the simulated cases into the combined table."""
    run_combine(
        spark, args.trusted, _build_database(args), args.simulated_table, args.combined
    )


@_register_command(
    "raw", "jdbc-url", "output", optional=(*_JDBC_OPTIONS, "simulated-table")
)
def harmonize(spark: SparkSession, args: Arguments) -> None:
    """Union feed and simulated cases, applying the same cleaning rules to both."""
    simulated_df = read_simulated(spark, _build_database(args), args.simulated_table)
    run_harmonize(
        read_snapshots(spark, args.raw, NO_EXTRA_FIELDS), simulated_df, args.output
    )


@_register_command("combined", "output")
def analyze(spark: SparkSession, args: Arguments) -> None:
    """Write case counts and mean age per status, plus a copy of the data with status encoded."""
    run_analysis(spark, args.combined, args.output)


@_register_command(
    "run-id",
    "landing",
    "trusted-zone",
    "refined-zone",
    "jdbc-url",
    optional=(
        *_FEED_OPTIONS,
        *_PARSING_OPTIONS,
        *_JDBC_OPTIONS,
        "case-table",
        "simulated-table",
    ),
)
def workflow(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, etl, combine and analyze as a single resumable workflow."""
    zones = Zones(args.landing, args.trusted_zone, args.refined_zone)
    options = (
        args.case_table,
        args.simulated_table,
        _parse_extra_fields(args),
        args.date_formats,
    )
    run_workflow(
        spark, _build_feed(args), zones, _build_database(args), args.run_id, *options
    ).show()


@_register_command("trusted", "output")
def train(spark: SparkSession, args: Arguments) -> None:
    """Train and evaluate the recovery model, then export test predictions and category indices."""
    predict.run_predict(spark, args.trusted, args.output)


@_register_command("trusted", "model")
def select_model(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate encodings and regularization settings, and save the best model."""
    predict.run_model_selection(read_trusted(spark, args.trusted), args.model).show()


@_register_command("trusted", "model", "output")
def rank_open_cases(spark: SparkSession, args: Arguments) -> None:
    """Train on closed cases, save the model and rank the open cases by risk."""
    predict.run_open_case_ranking(
        read_trusted(spark, args.trusted), args.model, args.output
    )


@_register_command("exports", "output", optional=("manifest", "file"))
def serve(spark: SparkSession, args: Arguments) -> None:
    """Write the listed prediction files (all by default) as JSON entries with summaries."""
    run_serve(_load_manifest(spark, args), args.exports, args.output)


@_register_command("combined", "output", "name", optional=("formats", "cluster-by"))
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the combined data as partitioned SQL tables in the session catalog."""
    combined_df = spark.read.parquet(args.combined)
    run_publish(combined_df, args.output, args.name, args.formats, args.cluster_by)


@_register_command(
    "path", "format", "name", optional=("schema", "partition-by", "file-option")
)
def define_table(spark: SparkSession, args: Arguments) -> None:
    """Register a SQL table over existing files, inferring the schema unless one is provided."""
    file_table = FileTable(
        args.path,
        args.format,
        args.partition_by,
        _parse_key_value_pairs(args.file_option),
    )
    schema = StructType.fromDDL(args.schema) if args.schema else None
    table_df = file_table.register(spark, args.name, schema)
    describe_columns(table_df).show(len(table_df.columns), truncate=False)
    table_df.show(PREVIEW_ROWS)


@_register_command(
    "report",
    "output",
    optional=(
        *(
            "landing",
            "responses",
            "trusted",
            "combined",
            "municipalities",
            "case-sketches",
        ),
        *(
            "exports",
            "manifest",
            "jdbc-url",
            *_JDBC_OPTIONS,
            "case-table",
            "simulated-table",
        ),
        *("scorecard", "since", "days"),
    ),
)
def report(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a Parquet table with the selected audit, summary or model evaluation."""
    settings = {name: vars(args).get(name) for name in ReportInputs.settings()}
    settings |= {
        "database": args.jdbc_url and _build_database(args),
        "scorecard": _load_scorecard(spark, args),
    }
    run_report(args.report, ReportInputs(spark, **settings), args.output)


@_register_command("raw", "trusted", optional=_PARSING_OPTIONS)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the trusted table using additional date formats (day-first by default)."""
    raw_df = read_snapshots(spark, args.raw, _parse_extra_fields(args))
    run_backfill(raw_df, args.trusted, args.date_formats or DAY_FIRST_FORMATS)


@_register_command("trusted", optional=("target-bytes",))
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the trusted table's small files into fewer, larger files."""
    run_compaction(spark, args.trusted, args.target_bytes)


@_register_command("trusted", "jdbc-url", optional=(*_JDBC_OPTIONS, "case-table"))
def upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the trusted rows into the database table, keeping one row per case."""
    trusted_df = read_trusted(spark, args.trusted)
    run_upsert(
        trusted_df,
        _build_database(args),
        args.case_table,
        f"{args.case_table}_without_id",
    )


@_register_command(
    "raw", "trusted", "checkpoint", optional=(*_PARSING_OPTIONS, *_STREAM_OPTIONS)
)
def refresh(spark: SparkSession, args: Arguments) -> None:
    """Append snapshots ingested since the last refresh to the trusted table."""
    options = (_parse_extra_fields(args), args.date_formats)
    trusted.refresh_trusted(
        spark, args.raw, args.trusted, _build_stream_settings(args), *options
    ).awaitTermination()


@_register_command(
    "responses",
    "trusted",
    "error-log",
    "quarantine",
    "checkpoint",
    optional=_STREAM_OPTIONS,
)
def stream_feed(spark: SparkSession, args: Arguments) -> None:
    """Stream feed responses directly into the trusted table."""
    paths = (args.responses, args.trusted, args.error_log, args.quarantine)
    trusted.stream_feed_to_trusted(
        spark, *paths, _build_stream_settings(args)
    ).awaitTermination()


@_register_command(
    "raw", "output", "checkpoint", optional=(*_STREAM_OPTIONS, "ids-per-range")
)
def stream_cases(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table with the latest state of each case."""
    _run_case_stream(cases.maintain_case_table, spark, args)


@_register_command(
    "raw", "output", "checkpoint", optional=(*_STREAM_OPTIONS, "ids-per-range")
)
def stream_statuses(spark: SparkSession, args: Arguments) -> None:
    """Maintain case counts and mean age per status."""
    _run_case_stream(cases.maintain_status_summary, spark, args)


@_register_command(
    "raw", "output", "checkpoint", optional=(*_STREAM_OPTIONS, "ids-per-range")
)
def stream_overdue(spark: SparkSession, args: Arguments) -> None:
    """Maintain the list of open cases without a recent report."""
    _run_case_stream(cases.maintain_overdue_list, spark, args)


@_register_command("raw", "output", "checkpoint", optional=_STREAM_OPTIONS)
def stream_daily(spark: SparkSession, args: Arguments) -> None:
    """Maintain record counts per department and publication date."""
    records.maintain_daily_counts(
        spark, args.raw, args.output, _build_stream_settings(args)
    ).awaitTermination()


@_register_command("raw", "output", "checkpoint", optional=_STREAM_OPTIONS)
def stream_distinct(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the stream of incoming records."""
    records.pass_distinct_records(
        spark, args.raw, args.output, _build_stream_settings(args)
    ).awaitTermination()


@_register_command(
    "raw", "output", "tallies", "checkpoint", optional=("scorecard", *_STREAM_OPTIONS)
)
def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score incoming records with a scorecard model and track its performance."""
    paths = (args.raw, args.output, args.tallies)
    records.score_arrivals(
        spark, *paths, _load_scorecard(spark, args), _build_stream_settings(args)
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caselake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("caselake").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName(f"caselake {args.run.__name__}").getOrCreate(),
        args,
    )


def _run_case_stream(
    start_stream: Callable, spark: SparkSession, args: Arguments
) -> None:
    query = start_stream(
        spark,
        args.raw,
        args.output,
        _build_stream_settings(args),
        ids_per_range=args.ids_per_range,
    )
    query.awaitTermination()


def _build_feed(args: Arguments) -> Feed:
    if bool(args.feed_url) == bool(args.responses):
        raise SystemExit("give either --feed-url or --responses")
    if args.feed_url:
        return PagedFeed(args.feed_url, args.page_size, args.connections)
    return lambda spark: spark.read.parquet(args.responses)


def _load_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.manifest and args.file:
        raise SystemExit("give --manifest or --file, not both")
    if args.manifest:
        return spark.read.parquet(args.manifest)
    return (
        build_manifest(spark, args.file)
        if args.file
        else discover_manifest(spark, args.exports)
    )


def _build_database(args: Arguments) -> Database:
    password = os.environ.get(PASSWORD_VARIABLE)
    options = _parse_key_value_pairs(args.jdbc_option)
    return Database(args.jdbc_url, args.jdbc_user, password, args.connections, options)


def _parse_key_value_pairs(options: Sequence[str] | None) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options or ())


def _parse_extra_fields(args: Arguments) -> StructType | None:
    if args.extra_fields is None:
        return None
    return (
        StructType.fromDDL(args.extra_fields) if args.extra_fields else NO_EXTRA_FIELDS
    )


def _load_scorecard(spark: SparkSession, args: Arguments) -> Scorecard:
    if args.scorecard is None:
        return STANDARD_SCORECARD
    return Scorecard.from_json(Location(spark, args.scorecard).read_text())


def _build_stream_settings(args: Arguments) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.max_batch_bytes)
