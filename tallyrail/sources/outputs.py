"""Output directories tied to an input fingerprint, so reruns never give mixed or stale results."""

import os

from pyspark.sql import DataFrame

from tallyrail.sources.files import Location
from tallyrail.sources.tables import fingerprint
from tallyrail.sources.workspace import new_run_folder


class FolderInUseError(FileExistsError):
    """Raised when a directory contains job output from different inputs or parameters."""


def output_folder(
    output_dir: str | os.PathLike | None,
    job_name: str,
    *inputs: DataFrame,
    **parameters: object,
) -> str:
    """Validate and return a job's output directory, or return a new one if none is given.

    An explicit directory stores a manifest of the parameters and a fingerprint of the input
    files' paths, sizes and modification times. A matching run may reuse the directory to resume
    after an interruption. Any other run raises :class:`FolderInUseError`.
    """
    spark = inputs[0].sparkSession
    if output_dir is None:
        return new_run_folder(spark, job_name)
    run_signature = repr(
        (list(map(_fingerprint_input_files, inputs)), sorted(parameters.items()))
    )
    manifest = Location(spark, output_dir) / "_made_from" / job_name
    if not manifest.exists():
        manifest.create_text(run_signature)
    elif manifest.read_text() != run_signature:
        raise FolderInUseError(
            f"{output_dir} holds the {job_name} of other input or parameters; name a new folder"
        )
    return os.fspath(output_dir)


def _fingerprint_input_files(rows: DataFrame) -> str:
    files = rows.inputFiles()
    if not files:
        return fingerprint(rows).name
    listing = rows.sparkSession.read.format("binaryFile").load(files)
    return fingerprint(listing.select("path", "length", "modificationTime")).name
