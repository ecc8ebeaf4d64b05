"""Run a job or a query from the command line: ``python -m tallyhouse COMMAND ...``."""

import argparse
import dataclasses
import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1
from tallyhouse.functions.times import utc_now
from tallyhouse.operators.validation import validate_rows
from tallyhouse.plans import replay, setup, stock_refresh
from tallyhouse.plans.archive import archive_ledger
from tallyhouse.plans.bulk_load import CATALOGUE_LAYOUT, MOVEMENT_LAYOUT, bulk_load
from tallyhouse.plans.catalogue import ingest_catalogue
from tallyhouse.plans.compaction import PERIODS, compact_ledger
from tallyhouse.plans.convert import ParquetCopy
from tallyhouse.plans.cycle import run_newest_deliveries
from tallyhouse.plans.landing import land_deliveries
from tallyhouse.plans.mart import build_mart
from tallyhouse.plans.migrate import migrate_history
from tallyhouse.plans.movements import ingest_movements
from tallyhouse.plans.report import report_inventory
from tallyhouse.plans.returns import write_reject_files
from tallyhouse.plans.strict import insert_strictly
from tallyhouse.plans.withdrawal import withdraw_deliveries
from tallyhouse.queries import (
    audits,
    jobs,
    models,
    reports,
    routing,
    streams,
    validation,
)
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import build_session
from tallyhouse.sources import generate
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ingest import IncrementalIngest

CONTRACTS = {"catalogue": CATALOGUE, "movements": MOVEMENT_V1}
LAYOUTS = {"catalogue": CATALOGUE_LAYOUT, "movements": MOVEMENT_LAYOUT}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (audits, jobs, models, reports, routing, streams, validation)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the product, ledger and queue tables if they do not exist."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.init_tables(warehouse)
    if args.load:
        setup.load_initial_rows(
            warehouse,
            {name: Dataset(spark, args.load).read(name) for name in warehouse.tables},
        )


def _validate(spark: SparkSession, args: Namespace) -> object:
    """Validate one delivery against its contract without storing it, and count rows by validation result."""
    directory, _, name = args.delivery.rstrip("/").rpartition("/")
    inbox = Inbox(spark, directory or ".")
    contract = CONTRACTS[args.feed]
    deliveries = [delivery for delivery in inbox.deliveries() if delivery.name == name]
    if not deliveries:
        raise FileNotFoundError(f"{args.delivery} is not a CSV delivery")
    reason_counts = (
        validate_rows(inbox.read(deliveries, contract), contract)
        .groupBy("rejection_reason")
        .count()
    )
    return {
        reason or "valid": row_count for reason, row_count in reason_counts.collect()
    }


def _ingest_catalogue(spark: SparkSession, args: Namespace) -> object:
    """Validate catalogue deliveries, upsert the products and refresh the snapshot."""
    inbox = Inbox(spark, args.inbox)
    return ingest_catalogue(
        inbox, Warehouse(spark, args.warehouse), inbox.newest() if args.newest else None
    )


def _ingest_movements(spark: SparkSession, args: Namespace) -> object:
    """Validate movement deliveries and route their rows to the ledger or the reject queue."""
    inbox = Inbox(spark, args.inbox)
    return ingest_movements(
        inbox, Warehouse(spark, args.warehouse), inbox.newest() if args.newest else None
    )


def _insert_strictly(spark: SparkSession, args: Namespace) -> object:
    """Insert each movement delivery into the ledger, rejecting the entire delivery on any key violation."""
    inbox = Inbox(spark, args.inbox)
    deliveries = inbox.deliveries()
    results = insert_strictly(
        inbox.read(deliveries, MOVEMENT_V1), Warehouse(spark, args.warehouse)
    )
    names_by_batch_id = {delivery.batch_id: delivery.name for delivery in deliveries}
    return {
        names_by_batch_id[result.batch_id]: result.asDict()
        for result in results.collect()
    }


def _replay(spark: SparkSession, args: Namespace) -> object:
    """Replay queued movements into the ledger if their product is now in the catalogue."""
    return replay.replay_rejected(Warehouse(spark, args.warehouse))


def _report(spark: SparkSession, args: Namespace) -> object:
    """Write the inventory report."""
    return {"report_path": report_inventory(Warehouse(spark, args.warehouse))}


def _open_inboxes_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Inbox, Inbox, Warehouse]:
    return (
        Inbox(spark, args.catalogue_inbox),
        Inbox(spark, args.movement_inbox),
        Warehouse(spark, args.warehouse),
    )


def _cycle(spark: SparkSession, args: Namespace) -> object:
    """Ingest the latest delivery of each feed, then write the report."""
    return run_newest_deliveries(*_open_inboxes_and_warehouse(spark, args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest both feeds, replay queued movements and refresh the report."""
    job = IncrementalIngest(*_open_inboxes_and_warehouse(spark, args))
    if args.every:
        job.start(every=args.every).awaitTermination()
    else:
        job.drain()


def _land(spark: SparkSession, args: Namespace) -> object:
    """Load new deliveries into the warehouse's raw landing tables for audits and feed reports."""
    return {"landed": land_deliveries(*_open_inboxes_and_warehouse(spark, args))}


def _return_to_sender(spark: SparkSession, args: Namespace) -> object:
    """Export each delivery's invalid records in the source schema, with rejection reasons."""
    return {
        "rejected": write_reject_files(
            Inbox(spark, args.inbox), CONTRACTS[args.feed], args.output
        )
    }


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back the specified deliveries from the product, ledger and queue tables."""
    catalogue, movements, warehouse = _open_inboxes_and_warehouse(spark, args)
    inboxes = {"catalogue": catalogue, "movements": movements}
    withdraw_deliveries(
        inboxes,
        warehouse,
        {feed: inbox.named(getattr(args, feed)) for feed, inbox in inboxes.items()},
    )


def _compact(spark: SparkSession, args: Namespace) -> object:
    """Compact the ledger's appended files into larger files by period."""
    return {
        "periods": compact_ledger(
            Warehouse(spark, args.warehouse).ledger, args.period, args.file_mb << 20
        )
    }


def _clean_queue(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate queue entries, and close those that are resolved or were queued before the cutoff."""
    return {
        "entries": replay.clean_queue(
            Warehouse(spark, args.warehouse), args.cutoff
        ).count()
    }


def _generate(spark: SparkSession, args: Namespace) -> object:
    """Write synthetic catalogue and movement deliveries to the inboxes for load testing."""
    num_products, num_movements, orphan_ratio = generate.TIERS[args.tier]
    num_products = args.products or num_products
    num_movements = args.movements or num_movements
    orphan_ratio = orphan_ratio if args.orphan_ratio is None else args.orphan_ratio
    catalogue_df = generate.generate_catalogue(spark, num_products, args.seed)
    movements_df = generate.generate_movements(
        spark, num_movements, num_products, orphan_ratio, args.seed
    )
    timestamp = f"{utc_now():%Y%m%d_%H%M%S}"
    return {
        "catalogue": Inbox(spark, args.catalogue_inbox).deliver(
            catalogue_df, f"catalogue_{timestamp}"
        ),
        "movements": Inbox(spark, args.movement_inbox).deliver(
            movements_df, f"movements_{timestamp}"
        ),
    }


def _convert(spark: SparkSession, args: Namespace) -> object:
    """Refresh the Parquet copy of a directory of CSV files."""
    return {
        "converted": ParquetCopy(spark, args.output, CONTRACTS[args.feed]).refresh(
            args.csv_folder
        )
    }


def _bulk_load(spark: SparkSession, args: Namespace) -> object:
    """Overwrite a typed table from a directory of CSV files, without contract validation."""
    result = bulk_load(spark, args.csv_folder, args.output, LAYOUTS[args.feed])
    return {
        "rows": result.rows.read().count(),
        "refused_files": result.refused.read().count(),
    }


def _mart(spark: SparkSession, args: Namespace) -> None:
    """Build and test the product dimension and the monthly flows."""
    dataset = Dataset(spark, args.data)
    build_mart(dataset.movements, dataset.products, args.output)


def _migrate_history(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an untyped movement history as a typed table partitioned by date."""
    migrate_history(Dataset(spark, args.data).history, args.output)


def _refresh_stock(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the stock table with movements from new load dates."""
    table = stock_refresh.stock_table(spark, args.output)
    stock_refresh.refresh_stock(
        Dataset(spark, args.data).movements, table, args.through
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Split the ledger into a cold archive and a hot table with opening balances."""
    archive_ledger(Dataset(spark, args.data).movements, args.output, args.cutoff)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result."""
    result_df = available_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Warehouse inventory ingestion and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], object], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    ingest_args = ("catalogue_inbox", "movement_inbox", "warehouse")
    newest_opts = dict(action="store_true", help="read only the latest delivery")
    cutoff_opts = dict(type=datetime.fromisoformat, required=True)
    feed_opts = dict(choices=CONTRACTS, default="movements")

    add_command("init", _init, "warehouse").add_argument(
        "--load", metavar="DATA", help="copy this folder's tables in"
    )
    add_command("validate", _validate, "delivery").add_argument("--feed", **feed_opts)
    add_command(
        "ingest-catalogue", _ingest_catalogue, "inbox", "warehouse"
    ).add_argument("--newest", **newest_opts)
    add_command(
        "ingest-movements", _ingest_movements, "inbox", "warehouse"
    ).add_argument("--newest", **newest_opts)
    add_command("insert-strictly", _insert_strictly, "inbox", "warehouse")
    add_command("replay", _replay, "warehouse")
    add_command("report", _report, "warehouse")
    add_command("cycle", _cycle, *ingest_args)
    add_command("stream", _stream, *ingest_args).add_argument(
        "--every", help="keep running, such as '5 minutes'"
    )
    add_command("land", _land, *ingest_args)
    add_command("return-to-sender", _return_to_sender, "inbox", "output").add_argument(
        "--feed", **feed_opts
    )
    add_command("clean-queue", _clean_queue, "warehouse").add_argument(
        "--cutoff", **cutoff_opts
    )
    add_command("convert", _convert, "csv_folder", "output").add_argument(
        "--feed", **feed_opts
    )
    add_command("bulk-load", _bulk_load, "csv_folder", "output").add_argument(
        "--feed", **feed_opts
    )
    add_command("mart", _mart, "data", "output")
    add_command("migrate-history", _migrate_history, "data", "output")
    add_command("archive", _archive, "data", "output").add_argument(
        "--cutoff", **cutoff_opts
    )
    refresh_parser = add_command("refresh-stock", _refresh_stock, "data", "output")
    refresh_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last complete load date",
    )

    withdraw_parser = add_command("withdraw", _withdraw, *ingest_args)
    for name in CONTRACTS:
        withdraw_parser.add_argument(
            f"--{name}",
            nargs="+",
            default=[],
            metavar="FILE",
            help="names in that inbox",
        )

    compact_parser = add_command("compact", _compact, "warehouse")
    compact_parser.add_argument("--period", choices=PERIODS, default="month")
    compact_parser.add_argument("--file-mb", type=int, default=128)

    generate_parser = add_command(
        "generate", _generate, "catalogue_inbox", "movement_inbox"
    )
    generate_parser.add_argument("--tier", choices=generate.TIERS, default="small")
    generate_parser.add_argument("--products", type=int)
    generate_parser.add_argument("--movements", type=int)
    generate_parser.add_argument("--orphan-ratio", type=float)
    generate_parser.add_argument("--seed", type=int, default=42)

    queries = dict(sorted(available_queries().items()))
    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:27} {function.__doc__}" for name, function in queries.items()
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument(
        "data", help="a warehouse, or a folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if any, as JSON."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = args.run(spark, args)
    if result is not None:
        print(json.dumps(result, default=dataclasses.asdict))
