"""Command line for the queries, the load jobs and the streams."""

import argparse
import datetime
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricetide import schemas
from pricetide.analytics import queries as analytics_queries
from pricetide.config import Config
from pricetide.jobs import bronze, catalog, corrections, fetch, history, hourly, silver
from pricetide.jobs import queries as job_queries
from pricetide.models import queries as model_queries
from pricetide.plans import queries as plan_queries
from pricetide.quality import queries as quality_queries
from pricetide.quality.loads import audit_runs
from pricetide.session import build_session
from pricetide.sources import queries as source_queries
from pricetide.sources.catalog_pages import find_coin_ids
from pricetide.sources.lake import Lake
from pricetide.streaming import alerts, loading, summaries
from pricetide.streaming import queries as stream_queries
from pricetide.streaming.base import StreamJob
from pricetide.streaming.unanswered import UnansweredRequests

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    source_queries,
    plan_queries,
    job_queries,
    analytics_queries,
    quality_queries,
    model_queries,
    stream_queries,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each stream's class, followed by the lake table that it maintains, if any.
STREAMS = {
    "responses": (loading.ResponseIngest,),
    "ticks": (loading.TickDeduplication,),
    "warehouse": (loading.WarehouseMerge, "warehouse"),
    "latest-price": (loading.LatestPrice, "current_prices"),
    "candles": (summaries.DailyCandles,),
    "sliding-average": (summaries.SlidingAverage,),
    "crossovers": (alerts.CrossoverAlerts,),
    "outages": (alerts.FeedOutages,),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = _build_parser().parse_args(arguments)
    args.run(args)


def list_queries(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a query on a folder of datasets, and show or save its result."""
    query = QUERIES[args.name]
    parameters = inspect.signature(query).parameters
    values = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.name} has no parameter {name}")
        values[name] = (
            _date(text) if parameters[name].annotation is datetime.date else text
        )
    result = query(build_session(), args.data, **values)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(truncate=60)


def update_catalog(args: argparse.Namespace) -> None:
    """Fetch the coin list and bring the stored catalog up to date."""
    lake = _open_lake(args)
    today = datetime.datetime.now(datetime.UTC).date()
    catalog.update_catalog(
        lake, fetch.fetch_coin_list(lake, args.config.price_service(), today)
    )


def find_coin(args: argparse.Namespace) -> None:
    """Show the ids that the last fetched coin list has under a name."""
    for row in find_coin_ids(
        _open_lake(args)["catalog_pages"].read(), args.name
    ).toLocalIterator():
        print(row.coin_id)


def load_history(args: argparse.Namespace) -> None:
    """Fetch a date range and replace a named table with it."""
    lake = _open_lake(args)
    _, responses = _fetch_range(lake, args)
    history.overwrite_history(lake, responses, args.from_date, args.to_date, args.table)


def average_coin(args: argparse.Namespace) -> None:
    """Find the coins with a name, store their prices as a named table and show their averages."""
    lake = _open_lake(args)
    pages = lake["catalog_pages"].read()
    args.coins = sorted(
        {row.coin_id for row in find_coin_ids(pages, args.name).toLocalIterator()}
    )
    if not args.coins:
        raise SystemExit(f"No coin is named {args.name}.")
    _, responses = _fetch_range(lake, args)
    history.compute_averages_by_name(
        lake, pages, responses, args.name, args.from_date, args.to_date, args.table
    ).orderBy(desc("price_date"), "coin_id").show()


def backfill(args: argparse.Namespace) -> None:
    """Fetch a date range, add the days that bronze lacks and rebuild silver."""
    lake = _open_lake(args)
    job = bronze.append_backfill if args.append else bronze.backfill_and_refresh
    job(lake, *_fetch_range(lake, args))


def refresh_silver(args: argparse.Namespace) -> None:
    """Rebuild silver from every row of bronze, or from the warehouse's daily prices."""
    lake = _open_lake(args)
    if args.source == "bronze":
        silver.refresh_silver(lake["bronze"], lake["silver"])
    else:
        silver.refresh_daily_silver(lake["warehouse"].read(), lake["silver"])


def extend_silver(args: argparse.Namespace) -> None:
    """Add the warehouse's further days to a silver table of daily prices."""
    lake = _open_lake(args)
    silver.add_late_prices(lake["warehouse"].read(), lake["silver"])


def compact_bronze(args: argparse.Namespace) -> None:
    """Remove repeated rows from bronze."""
    bronze.compact(_open_lake(args)["bronze"])


def load_hour(args: argparse.Namespace) -> None:
    """Fetch a watchlist's lookback range and load it. Fails if no coin at all was answered."""
    lake = _open_lake(args)
    now = datetime.datetime.now(datetime.UTC)
    run = (
        args.run_id or _generate_timestamp_id(),
        0,
        now,
        args.run_date,
        args.coin_list,
    )
    runs = lake.spark.createDataFrame([run], schemas.LOAD_RUNS)
    service = args.config.price_service()
    responses = fetch.fetch_prices(
        lake, service, runs=runs, retry_refused=args.retry_refused
    )
    if args.into == "silver":
        hourly.load_to_silver(lake, runs, responses)
    elif args.into == "warehouse":
        hourly.load_by_date(lake, runs, responses)
    elif args.into == "hourly_ticks":
        hourly.load_by_time(lake, runs, responses)
    else:
        corrections.apply_corrections(lake, responses)
    outcome = audit_runs(runs, responses).first()
    log.info("%s", outcome.asDict())
    if outcome.status in ("invalid", "failed"):
        raise SystemExit(f"Run {outcome.run_id} is {outcome.status}.")


def recover(args: argparse.Namespace) -> None:
    """Merge what stopped runs left in landing into the stores it was meant for, without repeats."""
    hourly.recover(_open_lake(args))


def run_stream(args: argparse.Namespace) -> None:
    """Run a stream over the files that arrive in a folder."""
    lake = _open_lake(args)
    job_type, *tables = STREAMS[args.job]
    home = f"{lake.root}/streams/{args.job}"
    job = job_type(lake.spark, args.inbox, home, *(lake[table] for table in tables))
    _run_job(job, args.every)


def watch_requests(args: argparse.Namespace) -> None:
    """Match arriving runs with arriving responses, and record the coins left unanswered."""
    lake = _open_lake(args)
    home = f"{lake.root}/streams/unanswered"
    job = UnansweredRequests(lake.spark, args.runs, home, args.responses)
    if args.complete_until:
        job.declare_complete(args.complete_until)
    _run_job(job, args.every)


def _run_job(job: StreamJob, every: str | None) -> None:
    if every:
        job.start(every).awaitTermination()
    else:
        job.catch_up()


def _open_lake(args: argparse.Namespace) -> Lake:
    return args.config.open_lake(build_session())


def _fetch_range(lake: Lake, args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    """One backfill request per coin, and the responses to them."""
    now = datetime.datetime.now(datetime.UTC)
    rows = [
        (request_id, coin, str(args.from_date), str(args.to_date), now)
        for request_id, coin in enumerate(args.coins, _generate_timestamp_id())
    ]
    requests = lake.spark.createDataFrame(rows, schemas.BACKFILL_REQUESTS)
    return requests, fetch.fetch_prices(
        lake, args.config.price_service(), requests=requests
    )


def _generate_timestamp_id() -> int:
    return time.time_ns() // 1000


def _date(text: str) -> datetime.date:
    return datetime.datetime.strptime(text, "%Y-%m-%d").date()


def _instant(text: str) -> datetime.datetime:
    instant = datetime.datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=datetime.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def command(run: Callable, configured: bool = True) -> Callable[..., object]:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        if configured:
            options.add_argument(
                "--config", type=Config.read, required=True, help="TOML file"
            )
        return options.add_argument

    command(list_queries, configured=False)
    option = command(run_query, configured=False)
    option("name", choices=QUERIES, metavar="name")
    option("--data", required=True, help="folder of datasets")
    option("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    option(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    option("--format", default="parquet")

    command(update_catalog)
    command(find_coin)("name")

    history_option = command(load_history)
    backfill_option = command(backfill)
    average_option = command(average_coin)
    average_option("name")
    for option in (history_option, backfill_option):
        option("coins", nargs="+", metavar="coin_id")
    for option in (history_option, backfill_option, average_option):
        option("--from", dest="from_date", type=_date, required=True)
        option("--to", dest="to_date", type=_date, required=True)
    for option in (history_option, average_option):
        option("--table", required=True)
    backfill_option(
        "--append", action="store_true", help="only append, keeping every price"
    )

    command(refresh_silver)(
        "--source", choices=("bronze", "warehouse"), default="bronze"
    )
    command(extend_silver)
    command(compact_bronze)

    option = command(load_hour)
    option("--run-date", required=True, help="such as 2024-10-01")
    option("--coin-list", required=True, help="such as \"['first-id', 'second-id']\"")
    option(
        "--run-id",
        type=int,
        help="repeat an earlier id to fetch only what it still lacks",
    )
    option(
        "--retry-refused",
        action="store_true",
        help="also repeat the calls that were refused",
    )
    stores = ("warehouse", "silver", "hourly_ticks", "corrected_ticks")
    option(
        "--into",
        choices=stores,
        default="warehouse",
        help="silver goes through the warehouse",
    )
    command(recover)

    stream_option = command(run_stream)
    watch_option = command(watch_requests)
    stream_option("job", choices=STREAMS)
    stream_option("--inbox", required=True)
    watch_option("--runs", required=True, help="folder in which runs arrive")
    watch_option("--responses", required=True, help="folder in which responses arrive")
    watch_option(
        "--complete-until", type=_instant, help="all earlier rows have arrived (UTC)"
    )
    for option in (stream_option, watch_option):
        option("--every", help="keep running at this interval, such as '1 hour'")
    return parser
