"""Dated snapshots of job output, with the most recent also published as ``latest``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame

from quire.sources.files import Location

LATEST = "latest"
_DATED_FOLDER_GLOB = "[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def run_stamp(run_date: date) -> str:
    """Format a run date as a folder name, such as ``24-04-08``."""
    return run_date.strftime("%y-%m-%d")


def format_version_timestamp(run_time: datetime) -> str:
    """The name of a version's folder, such as ``24-04-08-093000``."""
    return run_time.strftime("%y-%m-%d-%H%M%S")


def dated_folder(root: str, run_date: date) -> str:
    """Return the path of the snapshot folder for a run date."""
    return f"{root}/{run_stamp(run_date)}"


def run_folders(root: Location, run_date: date) -> list[str]:
    """Return a run's output folder names: its date, plus ``latest`` if no newer snapshot exists."""
    date_str = run_stamp(run_date)
    return (
        [date_str, LATEST]
        if all(date_str >= name for name in root.matching(_DATED_FOLDER_GLOB))
        else [date_str]
    )


def make_run_path_resolver(
    root: Location, run_date: date, dated_names: bool = False
) -> Callable[[str], list[str]]:
    """Return a function that maps a file name to its paths in the ``run_folders``.

    With ``dated_names``, the snapshot's file name is prefixed with the date, as in
    ``24-04-08/24-04-08-iv.csv``, so the date stays visible when the file is shared.
    """
    date_str, *other_folders = run_folders(root, run_date)
    prefixes = [
        f"{date_str}/{date_str}-" if dated_names else f"{date_str}/",
        *(f"{name}/" for name in other_folders),
    ]
    return lambda name: [prefix + name for prefix in prefixes]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def publish(
    df: DataFrame, root: str, run_date: date, writer: Callable[[DataFrame, str], None]
) -> None:
    """Call ``writer`` to overwrite the table in each of the ``run_folders``."""
    for name in run_folders(Location(df.sparkSession, root), run_date):
        writer(df, f"{root}/{name}")
