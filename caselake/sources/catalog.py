"""External catalog tables backed by directories of data files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from caselake.functions.columns import quoted
from caselake.sources.commits import repartition_for_write
from caselake.storage import Location

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Uncompressed text is tens of times larger than Parquet. Gzip is not splittable, so cap the
# number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "1000000",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS | _GZIP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | _GZIP_OPTIONS,
}
# CSV stores null as an empty field and the empty string as "". The reader distinguishes them
# only if `nullValue` is non-empty; a Unicode noncharacter avoids collisions with real data.
_READ_OPTIONS = {"csv": _CSV_DIALECT | {"multiLine": "true", "nullValue": "\uffffnull"}}
_INFER_SCHEMA_OPTIONS = {
    "csv": {"inferSchema": "true"},
    "json": {"inferTimestamp": "true"},
}


@dataclass(frozen=True)
class FileTable:
    """A file-backed table in any format Spark supports; `options` override the defaults.

    CSV and JSON are gzip-compressed unless the `compression` option is overridden.
    """

    path: str
    file_format: str
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, cluster_by: Sequence[str] = (), regroup: bool = True
    ) -> None:
        """Overwrite the table directory, sorting rows within each file by `cluster_by`.

        Set `regroup=False` to skip the shuffle if `df` is already partitioned by `partition_by`.
        """
        should_repartition = regroup and self.partition_by
        output_df = (
            repartition_for_write(df, self.partition_by) if should_repartition else df
        )
        if cluster_by:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *cluster_by)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        options = self._options(_WRITE_OPTIONS)
        writer.save(
            self.path, self.file_format, "overwrite", list(self.partition_by), **options
        )

    def detect_schema(self, spark: SparkSession) -> StructType:
        """Infer the schema from all files, mapping timestamps to `TimestampNTZType`."""
        options = _INFER_SCHEMA_OPTIONS.get(self.file_format, {}) | self._options(
            _READ_OPTIONS
        )
        schema = StructType()
        for inferred_field in spark.read.load(
            self.path, self.file_format, **options
        ).schema:
            is_timestamp = isinstance(inferred_field.dataType, TimestampType)
            schema.add(
                inferred_field.name,
                TimestampNTZType() if is_timestamp else inferred_field.dataType,
            )
        if not schema.fields:
            raise ValueError(f"{self.path} has no records to detect a schema from")
        return schema

    def register(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Create or replace the external table, inferring the schema if none is given."""
        if schema is None:
            schema = self.detect_schema(spark)
        quoted_name = ".".join(map(quoted, name.split(".")))
        # Dropping a managed table deletes its files; dropping an external one only removes metadata.
        if spark.catalog.tableExists(quoted_name):
            if spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            spark.sql(f"DROP TABLE {quoted_name}")

        clauses = [
            f"CREATE TABLE {quoted_name} ({schema.toDDL()}) USING {quoted(self.file_format)}"
        ]
        if options := self._options(_READ_OPTIONS):
            pairs = (
                f"{_sql_string_literal(key)} {_sql_string_literal(value)}"
                for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        # Use an absolute path: the catalog resolves relative paths against the warehouse directory.
        clauses.append(
            f"LOCATION {_sql_string_literal(str(Location(spark, self.path)))}"
        )
        spark.sql(" ".join(clauses))
        if self.partition_by:
            spark.catalog.recoverPartitions(quoted_name)
        return spark.table(quoted_name)

    def _options(self, defaults: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
        return {**defaults.get(self.file_format, {}), **self.options}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the name, data type, total row count and non-null count for each column."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(quoted(field.name)).alias("value_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
