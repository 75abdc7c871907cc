"""Column expressions for file and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName
from queuelens.functions.times import format_date, time_text

# Collectors name snapshot files merge_queue_<yyyyMMdd_HHmmss>.json.
SNAPSHOT_PREFIX = "merge_queue_"
SNAPSHOT_SUFFIX = ".json"

_MAX_SLUG_LENGTH = 80


def file_name(path: ColumnOrName) -> Column:
    """Return the basename of a path (the part after the last slash)."""
    return F.substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the parent folder (the part before the last slash), or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def is_snapshot_file(path: ColumnOrName) -> Column:
    name = file_name(path)
    return name.startswith(SNAPSHOT_PREFIX) & name.endswith(SNAPSHOT_SUFFIX)


def snapshot_file_name(taken_at: ColumnOrName) -> Column:
    timestamp_str = F.translate(
        F.concat_ws("_", format_date(taken_at), time_text(taken_at)), "-:", ""
    )
    return F.concat(F.lit(SNAPSHOT_PREFIX), timestamp_str, F.lit(SNAPSHOT_SUFFIX))


def safe_folder_name(*parts: ColumnOrName) -> Column:
    """Build a folder name from arbitrary strings that is valid and unique on any file system.

    The name is a readable slug followed by a hash. The hash prevents collisions caused by slugification
    or a case-insensitive file system, such as between the branches `main` and `Main`.
    """
    slug = F.regexp_replace(F.concat_ws("-", *parts), "[^A-Za-z0-9]+", "-")
    return F.concat_ws(
        "-", F.substring(slug, 1, _MAX_SLUG_LENGTH), F.md5(F.to_json(F.array(*parts)))
    )
