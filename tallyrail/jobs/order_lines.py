"""Fan out order lines to two processing branches."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.reports.order_lines import join_parts
from tallyrail.session import run_concurrently
from tallyrail.sources.files import Location, publish_atomically, write_parquet

logger = logging.getLogger(__name__)

BRANCHES = ("heavy", "light")


def enrich_and_write_lines(
    order_lines: DataFrame, parts: DataFrame, output_dir: str
) -> DataFrame:
    """Return order lines joined to parts, and log the number of unmatched lines.

    Also writes one copy of the input lines per branch, with a ``<branch>_processed`` flag.
    """
    output = Location(order_lines.sparkSession, output_dir)
    enriched = join_parts(order_lines, parts)

    def write_branch(branch: str) -> None:
        flagged = order_lines.withColumn(f"{branch}_processed", F.lit(True))
        publish_atomically(
            output, branch, lambda staging: write_parquet(flagged, staging)
        )

    unmatched_count, *_ = run_concurrently(
        order_lines.sparkSession,
        enriched.filter("NOT part_found").count,
        *(partial(write_branch, branch) for branch in BRANCHES),
    )
    logger.log(
        logging.WARNING if unmatched_count else logging.INFO,
        "%d order lines found no part",
        unmatched_count,
    )
    return enriched
