"""Command-line interface: ``python -m tallyrail <command> --help``."""

import argparse
import logging
from collections.abc import Sequence

from tallyrail.cli import analysis, ingestion, storage
from tallyrail.cli.options import add_command
from tallyrail.session import build_session

COMMANDS = (
    ingestion.ingest,
    ingestion.ingest_status,
    ingestion.load_files,
    ingestion.merge,
    ingestion.replay,
    ingestion.publish,
    ingestion.compact_table,
    storage.bulk_load,
    storage.synthesize,
    storage.fan_out,
    storage.sweep,
    storage.compact,
    storage.rebuild,
    storage.repair,
    storage.scan,
    storage.lookup,
    storage.answer,
    storage.time_layouts,
    analysis.monitor,
    analysis.track_messages,
    analysis.track_payments,
    analysis.latency_report,
    analysis.query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyrail",
        description="Payment ingestion, wide-column storage and analytics.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyrail").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(f"tallyrail {command.__name__}"), **options)
