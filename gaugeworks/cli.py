"""The command line: ingest files, load chunks, inspect jobs and run the ready-made queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks import schemas
from gaugeworks.jobs import state
from gaugeworks.operators.frames import create_empty_df, create_local_df
from gaugeworks.plans.bulk_load import load_chunks, merge_chunks
from gaugeworks.plans.consolidation import consolidate, describe_store_layout
from gaugeworks.plans.folders import Discovery, ingest_folder
from gaugeworks.plans.restore import load_chunk_files
from gaugeworks.plans.withdrawal import withdraw
from gaugeworks.quality.rules import QualityRules
from gaugeworks.registry import get_all_queries
from gaugeworks.session import build_session
from gaugeworks.store import tables
from gaugeworks.store.warehouse import ENVIRONMENTS, Warehouse
from gaugeworks.streaming.ingestion import (
    ingest_notice_stream,
    ingest_spool_stream,
    watch_folder,
    watch_manifest,
)
from gaugeworks.streaming.replay import run_until_caught_up
from gaugeworks.tenants import Tenants


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in one with the recommended settings."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("gaugeworks").setLevel(logging.INFO)
    result = options.run(spark or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a landing folder with one sub-folder per tenant."""
    run = ingest_folder(
        options.landing,
        _load_tenants(spark, options),
        options.store,
        options.environment,
        options.as_of,
        unlisted=not options.listed_only,
        manifest=(
            _read_table(spark, options.manifest, schemas.MANIFEST)
            if options.manifest
            else None
        ),
    )
    return run.results.select(
        "job_id", "tenant", "file_name", "status", "records_processed", "records_loaded"
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the files of a landing folder as they appear."""
    target = (
        _load_tenants(spark, options),
        _open_warehouse(spark, options),
        QualityRules(options.as_of),
    )
    if options.manifest:
        manifest = spark.readStream.schema(schemas.MANIFEST).parquet(options.manifest)
        writer = watch_manifest(manifest, options.landing, *target)
    else:
        writer = watch_folder(
            options.landing, *target, Discovery(unlisted=not options.listed_only)
        )
    _run_stream(writer, options)


def _work(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the uploads that the notices in a message table announce."""
    writer = ingest_notice_stream(
        spark.readStream.schema(schemas.QUEUE_MESSAGES).parquet(options.queue),
        lambda: _read_table(spark, options.uploads, schemas.UPLOADS),
        _load_tenants(spark, options),
        _open_warehouse(spark, options),
        QualityRules(options.as_of),
    )
    _run_stream(writer, options)


def _spool(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the spooled files that the notices in a message table point to."""
    writer = ingest_spool_stream(
        spark.readStream.schema(schemas.QUEUE_MESSAGES).parquet(options.queue),
        options.root,
        _load_tenants(spark, options),
        _open_warehouse(spark, options),
        QualityRules(options.as_of),
    )
    _run_stream(writer, options)


def _restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of exported CSV chunks into a warehouse that has their catalog."""
    return load_chunk_files(options.chunks, _open_warehouse(spark, options))


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bulk-load a table of CSV chunks that carry catalog ids."""
    requests = _read_table(spark, options.requests, schemas.LOAD_REQUESTS)
    load = load_chunks if options.keep_repeats else merge_chunks
    return load(
        requests,
        _load_tenants(spark, options).profiles,
        _open_warehouse(spark, options),
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take jobs back out of a warehouse, and restore the readings that they had blocked."""
    jobs = create_local_df(
        spark, [{"job_id": job_id} for job_id in options.job_ids], "job_id string"
    )
    return (
        withdraw(_open_warehouse(spark, options), jobs)
        .groupBy("job_id", "change")
        .count()
    )


def _layout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show over how many files and shards each month of readings is spread."""
    return describe_store_layout(_open_warehouse(spark, options)).orderBy(
        F.desc("n_files"), "segment", "month"
    )


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite a warehouse into a new one with few, sorted and sharded files."""
    target = Warehouse(spark, options.target, options.environment)
    consolidate(_open_warehouse(spark, options), target)
    return describe_store_layout(target).orderBy("segment", "month")


def _jobs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a warehouse's jobs, newest first, or look one up."""
    jobs = state.current_jobs(_open_warehouse(spark, options).read(tables.JOB_EVENTS))
    if options.job_id:
        return state.get_job_status(jobs, options.job_id)
    return state.list_newest_first(jobs.drop("errors"), options.tenant, options.status)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a snapshot folder."""
    return get_all_queries()[options.name](spark, options.snapshot)


def _run_stream(writer: DataStreamWriter, options: argparse.Namespace) -> None:
    if options.every is None:
        run_until_caught_up(writer)
    else:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()


def _read_table(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    if path is None:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema)
    if path.endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def _load_tenants(spark: SparkSession, options: argparse.Namespace) -> Tenants:
    return Tenants(
        _read_table(spark, options.profiles, schemas.TENANT_PROFILES),
        _read_table(spark, options.context_rules, schemas.CONTEXT_RULES),
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.store, options.environment)


def _build_parser() -> argparse.ArgumentParser:
    store, tenants, rules, stream, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--store", required=True, help="root folder of the warehouse")
    store.add_argument("--environment", choices=ENVIRONMENTS, default="dev")
    tenants.add_argument(
        "--profiles", required=True, help="tenant profiles, Parquet or JSON"
    )
    tenants.add_argument(
        "--context-rules", help="alias and prefix rules, Parquet or JSON"
    )
    rules.add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: the current time"
    )
    stream.add_argument(
        "--every", type=int, metavar="SECONDS", help="default: catch up and stop"
    )
    output.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )
    output.add_argument("--show", type=int, default=20, metavar="ROWS")

    parser = argparse.ArgumentParser(prog="gaugeworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    for run, last in ((_ingest, output), (_watch, stream)):
        land = command(run, store, tenants, rules, last)
        land.add_argument("landing")
        land.add_argument(
            "--listed-only", action="store_true", help="skip empty, _* and .* files"
        )
        land.add_argument(
            "--manifest", help="a table of paths to take, instead of listing"
        )
    for run, files in ((_work, "uploads"), (_spool, "root")):
        work = command(run, store, tenants, rules, stream)
        work.add_argument("queue")
        work.add_argument(files)
    command(_restore, store, output).add_argument("chunks")
    load = command(_load, store, tenants, output)
    load.add_argument("requests")
    load.add_argument(
        "--keep-repeats", action="store_true", help="also store known readings"
    )
    command(_withdraw, store, output).add_argument(
        "job_ids", nargs="+", metavar="job_id"
    )
    command(_layout, store, output)
    command(_consolidate, store, output).add_argument(
        "target", help="root of the new warehouse"
    )
    jobs = command(_jobs, store, output)
    for name in ("--job-id", "--tenant", "--status"):
        jobs.add_argument(name)
    query = command(_query, output)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("snapshot")
    return parser
