"""Read snapshot documents from collector folders and separate valid files from invalid ones."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from queuelens.functions.columns import evaluate_once, null_if_empty, or_default
from queuelens.functions.labels import format_template
from queuelens.functions.paths import (
    SNAPSHOT_PREFIX,
    SNAPSHOT_SUFFIX,
    folder_of,
    is_snapshot_file,
)
from queuelens.functions.times import EPOCH, parse_instant
from queuelens.sinks.files import unique_name, write_output
from queuelens.sinks.filesystem import Location
from queuelens.sources.folders import (
    LISTING_SCHEMA,
    list_files,
    find_scan_roots,
    with_content,
)
from queuelens.sources.schemas import SNAPSHOT_SCHEMA
from queuelens.sources.tables import FILE_STREAM_OPTIONS, ensure_parallelism, read_table

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_EXPORT_FILE_GLOBS = ("part-*.json", "part-*.json.gz")


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "snapshot_files"), "file_path"
    )


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all snapshots under a folder into the `snapshot_files` schema.

    Includes files that match the snapshot naming pattern and documents in exported part files.
    """
    listing = list_files(spark, folder)
    files = with_content(listing.filter(is_snapshot_file("file_path")))
    export_roots = find_scan_roots(listing, folder, *_EXPORT_FILE_GLOBS)
    return (
        files.union(read_exported_snapshots(spark, *export_roots))
        if export_roots
        else files
    )


def read_exported_snapshots(spark: SparkSession, *folders: str) -> DataFrame:
    """Read plain or gzipped JSON Lines from an export or rebuild, treating each line as a snapshot file.

    File names are derived from the document's timestamp and ID, so they sort in poll order and are stable
    across exports. A line missing either value is named by its content hash.
    """
    file_glob = "{" + ",".join(_EXPORT_FILE_GLOBS) + "}"
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    lines = reader.text(list(folders)).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS part_path",
        f"{EPOCH} + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND AS modified_at",
        "value AS content",
        "json_tuple(value, 'timestamp', 'response_id', 'snapshot_id') AS (stamp, response_id, snapshot_id)",
    )
    padded_timestamp = F.rpad(F.regexp_replace("stamp", "[^0-9]", ""), 20, "0")
    padded_id = F.lpad(
        F.coalesce("response_id", "snapshot_id").try_cast("bigint").cast("string"),
        20,
        "0",
    )
    file_id = F.coalesce(
        format_template("{}_{}", padded_timestamp, padded_id), F.md5("content")
    )
    path = format_template(
        f"{{}}/{SNAPSHOT_PREFIX}{{}}{SNAPSHOT_SUFFIX}", folder_of("part_path"), file_id
    )
    return lines.select(path.alias("file_path"), "modified_at", "content")


def stream_snapshot_folder(
    spark: SparkSession, folder: str, state_dir: str
) -> DataFrame:
    """Stream the listing of snapshot files currently under a folder. Files must be moved in atomically.

    Each call appends newly discovered paths to a log in `state_dir`, and the stream reads from that log.
    """
    listing = list_files(spark, folder).filter(is_snapshot_file("file_path"))
    file_log = Location(spark, state_dir) / "landed"
    file_log.create_folder()
    new_files = listing.join(
        spark.read.schema(LISTING_SCHEMA).parquet(
            file_log.path, recursiveFileLookup=True
        ),
        "file_path",
        "left_anti",
    )
    if not new_files.isEmpty():
        write_output(new_files, state_dir, f"landed/{unique_name()}", "parquet")
    reader = spark.readStream.schema(LISTING_SCHEMA).options(
        recursiveFileLookup=True, **FILE_STREAM_OPTIONS
    )
    return reader.parquet(file_log.path)


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each file once and add `document`, `taken_at` and the rejection `reason`, if any.

    `front_ci_started_at` is the stored CI start time of the first entry. `parsed` is the document before
    its string fields are decoded, which is cheaper for plans that only need numeric fields.
    """
    content = F.col("content")
    parsed = F.get("_enclosed.items", 0)
    is_well_formed = _is_single_object(
        F.col("_enclosed"), content
    ) & _string_fields_match_schema(parsed, StructType.fromDDL(SNAPSHOT_SCHEMA))
    has_text = content.rlike(r"[^ \t\r\n]")
    timestamp = parsed["timestamp"].cast("string")
    ci_start = F.get(parsed["entries"], 0)["ci_status"]["ci_started_at"].cast("string")

    reason = (
        F.when(
            ~or_default(is_well_formed, False),
            F.when(has_text, "malformed").otherwise("empty"),
        )
        .when(null_if_empty(timestamp).isNull(), "no_timestamp")
        .when(F.col("taken_at").isNull(), "bad_timestamp")
        .when(
            null_if_empty(ci_start).isNotNull() & F.col("front_ci_started_at").isNull(),
            "bad_ci_start",
        )
    )
    return (
        files.withColumn("_enclosed", evaluate_once(_parse_wrapped_json(content)))
        .withColumns(
            {
                "taken_at": parse_instant(timestamp),
                "front_ci_started_at": parse_instant(ci_start),
            }
        )
        .withColumn("reason", evaluate_once(reason))
        .withColumns(
            {"parsed": parsed, "document": parsed.cast(f"STRUCT<{SNAPSHOT_SCHEMA}>")}
        )
        .drop("_enclosed")
    )


def validate_snapshots(files: DataFrame) -> DataFrame:
    """Run `validate_files` on files that match the snapshot naming pattern; other files are never parsed."""
    return validate_files(files.filter(is_snapshot_file("file_path")))


def filter_valid(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter("reason IS NULL")


def filter_rejected(validated_files: DataFrame) -> DataFrame:
    """Return rejected files with their reason and raw content, for a quarantine table."""
    return validated_files.filter("reason IS NOT NULL").select(
        "file_path", "reason", "modified_at", "content"
    )


def rejected_content() -> Column:
    """Return `content` for rejected files only, so checkpoints do not store the raw text of valid files."""
    return F.expr("if(reason IS NULL, NULL, content) AS content")


def _parse_wrapped_json(content: Column) -> Column:
    """Parse the content as the first element of an array, followed by a sentinel holding the content hash.

    This works around two lenient `from_json` behaviors. It ignores anything after the first value, whereas the
    sentinel only comes second if the content is exactly one value. It also coerces any value into a string
    field, so string fields are read as variants, which preserve the JSON type.
    """
    wrapped_json = format_template(
        '{{"items": [{}, {{"total_prs": {}}}]}}', content, F.xxhash64(content)
    )
    schema = f"items ARRAY<STRUCT<{SNAPSHOT_SCHEMA.replace('STRING', 'VARIANT')}>>, damage STRING"
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _is_single_object(wrapper: Column, content: Column) -> Column:
    items = wrapper["items"]
    sentinel_matches = F.get(items, 1)["total_prs"] == F.xxhash64(content)
    return wrapper["damage"].isNull() & sentinel_matches & F.get(items, 0).isNotNull()


def _string_fields_match_schema(value: Column, data_type: DataType) -> Column | None:
    """Check that every declared string field holds a string or null. Return None if the type has no such field."""
    if isinstance(data_type, StringType):
        return or_default(F.schema_of_variant(value).isin("STRING", "VOID"), True)
    if isinstance(data_type, ArrayType):
        return or_default(
            F.forall(
                value,
                lambda item: _string_fields_match_schema(item, data_type.elementType),
            ),
            True,
        )
    if isinstance(data_type, StructType):
        conditions = (
            _string_fields_match_schema(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(
            and_, (condition for condition in conditions if condition is not None)
        )
    return None
