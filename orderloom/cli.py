"""Run a job from the command line and show the resulting DataFrame."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence

from orderloom.jobs import (
    analysis,
    etl,
    history,
    incremental,
    inspection,
    publication,
    refresh,
    release,
    validation,
)
from orderloom.runtime import build_session
from orderloom.streaming import jobs as streams

# Jobs that read from a raw data directory and write to an output directory.
RAW_JOBS = (
    refresh.full_refresh,
    inspection.raw_extraction_profile,
    inspection.data_quality_audit,
    etl.order_etl_job,
    validation.cleaning_run_metrics,
    incremental.orders_upsert,
    incremental.kpi_incremental_refresh,
    history.order_version_history,
)
STREAM_JOBS = (
    streams.stream_order_ingest,
    streams.stream_order_status_tracker,
    streams.stream_monthly_delivery_kpis,
    streams.stream_geo_lookup,
    streams.stream_late_poor_reviews,
)

# Jobs that operate on the output directory of a previous ETL run.
EXPORT_JOBS = (
    validation.validate_exports,
    analysis.explore_export,
    analysis.analyse_export,
    publication.publish_kpis,
    release.release_export,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*RAW_JOBS, *EXPORT_JOBS, *STREAM_JOBS):
        description = re.sub(r":\w+:|`", "", inspect.getdoc(job))
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        if job in EXPORT_JOBS:
            command.add_argument(
                "processed_dir", help="the output folder of an ETL run"
            )
        else:
            command.add_argument("raw_dir", help="the folder with the raw tables")
            command.add_argument("output_dir", help="the folder to write to")
        if job in STREAM_JOBS:
            command.add_argument(
                "--every", help='keep running at this interval, such as "1 minute"'
            )
        if job is streams.stream_late_poor_reviews:
            command.add_argument(
                "--spread",
                type=int,
                default=argparse.SUPPRESS,
                help="tasks per order's reviews",
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Cluster configuration comes from ``spark-submit``."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    job(build_session(), **options).show(truncate=False)
