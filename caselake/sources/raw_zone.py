"""Raw zone I/O: snapshots stored as UTF-8 JSON arrays, plus their control and error logs.

A snapshot is a single file or a directory with one file per page. The snapshot name encodes the
run timestamp and each page name encodes the offset of its first record, so `run_ts` and
`record_no` can be derived without modifying the landed data. Values already present in a record
take precedence.

Files are read whole and parsed with `from_json`. The multi-line JSON reader also loads an entire
array into memory, but it does not expose record positions, and it is many times slower on numeric
values declared as strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.dates import RUN_TIMESTAMP_FORMAT
from caselake.functions.json_arrays import parse_json_records
from caselake.functions.parsing import parse_formatted, parse_id, parse_timestamp
from caselake.operators.feed import snapshot_name
from caselake.operators.ordered import OrderedGroups
from caselake.records import CONTENT_FIELDS, RAW_COLUMNS
from caselake.session import listing_settings, session_settings
from caselake.sources.named_files import write_named_files
from caselake.sources.raw_fields import discover_fields
from caselake.storage import Location

SNAPSHOT_FOLDER = "raw"
CONTROL_LOG_FOLDER = "control"
ERROR_LOG_FOLDER = "error_logs"
CONTROL_LOG_SCHEMA = "timestamp string, records_count bigint, source string, status string, filename string"
NO_EXTRA_FIELDS = StructType()
CORRUPT_FILE = "_damaged_file"

_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
# The file source skips files much older than the newest one; effectively disable that cutoff.
_MAX_FILE_AGE = "36500d"
_RUN_STAMP_PATTERN = r"_(\d{8}_\d{6})\.json(?:/[^/]+)?$"
_FIRST_RECORD_PATTERN = r"/from-(\d+)-fetch-[^/]+$"


def land_pages(
    responses_df: DataFrame, validated_df: DataFrame, landing_root: str
) -> int:
    """Write each valid response body unmodified to its run's snapshot; return the file count."""
    Location(
        responses_df.sparkSession, f"{landing_root}/{SNAPSHOT_FOLDER}"
    ).make_folder()
    valid_df = validated_df.filter(F.col("records").isNotNull())
    offsets_df = (
        OrderedGroups.of(valid_df, ["run_stamp"], ["source", "page_no", "fetch_id"])
        .with_running_total("records_so_far", F.col("records"))
        .result()
    )
    path = F.format_string(
        "%s/from-%012d-fetch-%d.json",
        snapshot_name("run_stamp"),
        F.col("records_so_far") - F.col("records"),
        "fetch_id",
    )
    pages_df = responses_df.join(
        offsets_df.select("fetch_id", path.alias("path")), "fetch_id"
    )
    return write_named_files(
        pages_df.select("path", F.col("body").alias("content")), landing_root
    )


def read_snapshots(
    spark: SparkSession, path: str, extra_fields: StructType | None = None
) -> DataFrame:
    """Read one raw row per record from a directory or glob; missing known fields are null.

    Unknown fields pass through; declare them in `extra_fields` to skip the schema inference pass.
    Corrupt files produce no rows; use `damaged_files` to list them.
    """
    return drop_corrupt_records(scan_snapshots(spark, path, extra_fields))


def scan_snapshots(
    spark: SparkSession, path: str, extra_fields: StructType | None = None
) -> DataFrame:
    """Like `read_snapshots`, but include one row per corrupt file, with its path in CORRUPT_FILE.

    A file is corrupt if it contains anything other than exactly one JSON array of objects.
    """
    with session_settings(spark, listing_settings(spark)):
        files_df = spark.read.format("text").options(**_WHOLE_FILE_OPTIONS).load(path)
    if extra_fields is None:
        extra_fields = discover_fields(spark, path).extra_fields
    return _parse_records(files_df, extra_fields)


def stream_snapshots(
    spark: SparkSession,
    path: str,
    max_batch_bytes: int,
    extra_fields: StructType = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Return the streaming equivalent of `scan_snapshots`, processing each file once."""
    reader = spark.readStream.format("text").options(**_WHOLE_FILE_OPTIONS)
    return _parse_records(
        reader.options(**file_stream_options(max_batch_bytes)).load(path), extra_fields
    )


def drop_corrupt_records(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.filter(F.col(CORRUPT_FILE).isNull()).drop(CORRUPT_FILE)


def damaged_files(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.select(F.col(CORRUPT_FILE).alias("path")).dropna()


def file_stream_options(max_batch_bytes: int) -> dict[str, str]:
    """Return options for a recursive file stream that never skips late-arriving files."""
    return {
        "recursiveFileLookup": "true",
        "maxFileAge": _MAX_FILE_AGE,
        "maxBytesPerTrigger": str(max_batch_bytes),
    }


def read_control_log(spark: SparkSession, landing_root: str) -> DataFrame:
    log_df = spark.read.json(f"{landing_root}/{CONTROL_LOG_FOLDER}", CONTROL_LOG_SCHEMA)
    return log_df.withColumnRenamed("timestamp", "run_stamp")


def _parse_records(files_df: DataFrame, extra_fields: StructType) -> DataFrame:
    # Read known fields as strings, because the feed sends the same field both quoted and unquoted.
    json_text = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    records = parse_json_records(json_text, RAW_COLUMNS, extra_fields)

    def extract_from_path(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_path", pattern, 1)

    landed_at = F.coalesce(
        parse_formatted(extract_from_path(_RUN_STAMP_PATTERN), RUN_TIMESTAMP_FORMAT),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    )
    page_offset = F.coalesce(
        parse_id(extract_from_path(_FIRST_RECORD_PATTERN)), F.lit(0)
    )
    record = F.col("record")
    record_offset = F.col("first_record") + F.col("index")
    return (
        files_df.withColumns({"landed_at": landed_at, "first_record": page_offset})
        .select(
            "_metadata.file_path",
            "landed_at",
            "first_record",
            F.posexplode(F.coalesce(records, F.array(F.lit(None)))).alias(
                "index", "record"
            ),
        )
        .select(
            parse_id(record["case_id"]).alias("case_id"),
            *(record[name].alias(name) for name in CONTENT_FIELDS),
            F.coalesce(parse_timestamp(record["run_ts"]), "landed_at").alias("run_ts"),
            F.coalesce(parse_id(record["record_no"]), record_offset).alias("record_no"),
            *(record[name].alias(name) for name in extra_fields.names),
            F.when(record.isNull(), F.col("file_path")).alias(CORRUPT_FILE),
        )
    )
