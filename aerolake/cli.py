"""Command-line interface, run with ``python -m aerolake <command>`` or spark-submit."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolake import plans
from aerolake.models.scoring import Scorer
from aerolake.models.store import ModelStore
from aerolake.plans.daily import MODES, daily_refresh
from aerolake.plans.loading.deliveries import reconcile_delivery_counts, ingest_delivery
from aerolake.plans.loading.star_schema import register_star_schema_views
from aerolake.plans.quality.gate import QualityGateError
from aerolake.session import build_session
from aerolake.sources.warehouse import NotStoredError, Warehouse
from aerolake.streaming import jobs as streams
from aerolake.streaming.runtime import LiveTable, read_stream

logger = logging.getLogger(__name__)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data)`` functions in ``aerolake.plans``, excluding readers."""
    jobs = {}
    for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data",
            ]
            defined_in_module = function.__module__ == info.name
            if (
                has_job_signature
                and defined_in_module
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return jobs


def _answer_requests(
    requests: DataFrame, warehouse: Warehouse, interval: str | None
) -> LiveTable:
    scorer = Scorer.load(ModelStore(warehouse))
    return streams.score_request_stream(requests, scorer, warehouse, interval)


# Maps each stream name to its job and the input tables whose directories it monitors.
_STREAMS = {
    "airport_daily": (streams.track_airport_days, ["flights_raw"]),
    "hourly_traffic": (streams.track_hourly_traffic, ["flights_raw"]),
    "flight_state": (streams.track_flight_state, ["flight_updates"]),
    "weather_alerts": (streams.alert_on_bad_weather, ["flights_raw", "weather_hourly"]),
    "request_answers": (_answer_requests, ["schedule_requests"]),
}


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[args.job]
    options = dict(args.option)
    if "warehouse_dir" in inspect.signature(job).parameters:
        options["warehouse_dir"] = args.warehouse
    return job(spark, args.data, **options)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return daily_refresh(spark, args.data, warehouse_dir=args.warehouse, mode=args.mode)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    ingest_delivery(warehouse, args.data)
    return reconcile_delivery_counts(warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_star_schema_views(Warehouse(spark, args.warehouse))
    for name, job in discover_batch_jobs().items():
        if name.startswith(("staging_", "view_")):
            job(spark, args.data)
    return spark.sql(args.query)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    start_stream, tables = _STREAMS[args.stream]
    inputs = [
        read_stream(spark, f"{args.data}/{table}.parquet", table) for table in tables
    ]
    return start_stream(
        *inputs, Warehouse(spark, args.warehouse), args.interval
    ).drain()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aerolake", description="Flight-operations analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("--data", required=True, help="folder with the input")
        subparser.add_argument(
            "--warehouse", required=name != "run", help="folder for stored output"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="or else show this many rows"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, "run one batch job")
    run.add_argument("job", choices=sorted(discover_batch_jobs()), metavar="job")
    run.add_argument(
        "--option", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )
    refresh = add_command("refresh", _refresh, "run the daily job")
    refresh.add_argument("--mode", choices=MODES, default="all")
    add_command("ingest", _ingest, "load a folder of delivered CSV files")
    sql = add_command(
        "sql", _sql, "query the stored star schema and the views with Spark SQL"
    )
    sql.add_argument("query")
    stream = add_command(
        "stream", _stream, "keep a table current as Parquet files arrive"
    )
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without, stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the quality gate fails or a stored input is missing."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_batch_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerolake").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (QualityGateError, NotStoredError) as error:
        logger.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
