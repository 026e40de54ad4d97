"""Versioned model persistence. A saved model is a folder with a ``model.json`` and any tables the model needs.

Saving to the same folder again adds a version, and loading uses the latest complete version.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from siftworks.errors import InputError
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output, find_latest_complete_output

_METADATA_FILE = "model.json"


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a complete saved model."""
    return find_latest_complete_output(spark, folder, _METADATA_FILE) is not None


def save_version(
    spark: SparkSession,
    folder: str,
    metadata: dict[str, Any],
    write: Callable[[Output], Any],
) -> None:
    """Atomically commit a new model version, calling ``write`` to write its tables."""

    def write_model(version: Output) -> None:
        write(version)
        write_metadata(spark, version.folder, metadata)

    CommitStore(spark, folder).commit(write_model)


def write_metadata(spark: SparkSession, folder: str, metadata: dict[str, Any]) -> None:
    """Write the ``model.json`` that marks a folder as a saved model."""
    storage.write_json(spark, storage.join(folder, _METADATA_FILE), metadata)


def open_latest_version(spark: SparkSession, folder: str) -> tuple[str, dict[str, Any]]:
    """Return the folder and metadata of the latest model version, or raise ``InputError`` if there is none."""
    version_folder = find_latest_complete_output(spark, folder, _METADATA_FILE)
    if version_folder is None:
        raise InputError(f"No saved model in {folder}; train it first.")
    return version_folder, storage.read_json(
        spark, storage.join(version_folder, _METADATA_FILE)
    )
