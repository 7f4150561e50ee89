"""Read raw CSV and Parquet files, and write Parquet folders."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cupel.errors import ConfigError
from cupel.sources.tasks import BYTES_PER_TASK, get_max_rows_per_file

FILE_FORMATS = ("csv", "parquet")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
# Reader options for CSV that escapes quotes by doubling them. Without the second option, quoted NUL characters are lost.
CSV_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# A row group is the smallest unit a task can read.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": BYTES_PER_TASK // 2}


@dataclass(frozen=True)
class FileSource:
    """A CSV or Parquet source, given as a file, folder or glob.

    ``header``, ``infer_schema`` and ``columns`` apply to CSV only. ``columns`` names the fields by
    position, overriding the file's header. ``options`` are passed to the Spark reader unchanged.
    """

    path: str
    file_format: str = "csv"
    header: bool = True
    infer_schema: bool = True
    columns: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ConfigError(
                f"file_format must be one of {', '.join(FILE_FORMATS)}, not {self.file_format!r}"
            )

    @classmethod
    def from_settings(
        cls,
        source_path: str,
        file_format: str = "csv",
        options: Mapping[str, object] | None = None,
        columns: Sequence[str] = (),
    ) -> FileSource:
        """Create a source from an asset's settings."""
        options = dict(options or {})
        header, infer_schema = (
            _is_enabled(options.pop(key, True)) for key in ("header", "infer_schema")
        )
        infer_schema = _is_enabled(options.pop("inferSchema", infer_schema))
        return cls(
            source_path, file_format.lower(), header, infer_schema, columns, options
        )

    def read(self, spark: SparkSession, as_text: Collection[str] = ()) -> DataFrame:
        """Read the files. CSV columns in ``as_text`` are always read as strings, so ``007`` stays ``007``."""
        reader = spark.read.format(self.file_format).options(**self._reader_options())
        if self.file_format == "csv":
            reader = reader.schema(self.schema(spark, as_text))
        return reader.load(self.path)

    def stream(
        self,
        spark: SparkSession,
        schema: StructType | str,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Read the files as a stream, with at most ``max_files_per_trigger`` files per micro-batch."""
        reader = (
            spark.readStream.format(self.file_format)
            .schema(schema)
            .options(**self._reader_options())
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(self.path)

    def schema(self, spark: SparkSession, as_text: Collection[str] = ()) -> StructType:
        """Return the read schema. CSV files are scanned only if at least one column needs type inference."""
        reader = spark.read.format(self.file_format).options(**self._reader_options())
        if self.file_format != "csv":
            return reader.load(self.path).schema
        column_names = self.columns or reader.load(self.path).columns
        inferred_types = {}
        if self.infer_schema and any(name not in as_text for name in column_names):
            inferred_schema = reader.option("inferSchema", True).load(self.path).schema
            inferred_types = {
                name: struct_field.dataType
                for name, struct_field in zip(column_names, inferred_schema)
                if name not in as_text
            }
        return StructType(
            [
                StructField(name, inferred_types.get(name, StringType()))
                for name in column_names
            ]
        )

    def _reader_options(self) -> dict[str, object]:
        return (
            {**self.options, "header": self.header}
            if self.file_format == "csv"
            else dict(self.options)
        )


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``df`` to a Parquet folder with the given save mode. ``compression`` defaults to the session's codec."""
    writer = df.write.options(
        maxRecordsPerFile=get_max_rows_per_file(df.sparkSession),
        **SMALL_ROW_GROUP_OPTIONS,
    )
    writer.parquet(
        path, mode=mode, partitionBy=list(partition_by) or None, compression=compression
    )


def read_parquet_if_committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the Parquet folder at ``path``, or return None if no write has been committed there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A streaming sink with no batches yet raises an error that can only be identified by its message.
        if error.getCondition() == "PATH_NOT_FOUND" or "Unable to infer schema" in str(
            error
        ):
            return None
        raise


def _is_enabled(value: object) -> bool:
    return str(value).lower() == "true"
