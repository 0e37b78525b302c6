"""The warehouse directory where jobs store tables, extracts, models and JSON metadata."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.sources import csv, files
from aerolake.sources.scratch import get_checkpoint_dir
from aerolake.sources.tables import InputData, compute_input_version

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


class NotStoredError(FileNotFoundError):
    """Raised when a table or model is missing or was only partially written."""


@dataclass(frozen=True)
class Warehouse:
    """Named outputs under one root directory. Writing to an existing name overwrites it."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, data: InputData, root: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``root``, or a default one under the shared checkpoint directory.

        The default warehouse is scoped to one Spark application and one input version, so jobs
        can reuse each other's output without reading stale tables.
        """
        if root is None:
            app_id = spark.sparkContext.applicationId
            version = compute_input_version(spark, data)
            root = files.join(get_checkpoint_dir(spark), "aerolake", app_id, version)
        return cls(spark, str(root))

    def path(self, name: str) -> str:
        """Return the path of a named output, which must be strictly inside the root."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a name inside the warehouse.")
        return files.join(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, files.join(self.path(name), "_SUCCESS"))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and return that table."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def write_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_col)
        # Spark does not write a _SUCCESS marker after a dynamic partition overwrite.
        self.write_text(f"{name}/_SUCCESS", "")
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table, using its stored schema unless one is given."""
        return self.spark.read.load(self._finished(name), "parquet", schema)

    def read_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a Parquet table, building and writing it first if it is missing."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a directory of CSV files with headers and read it back."""
        writer = df.write.options(
            maxRecordsPerFile=_CSV_ROWS_PER_FILE, **csv.LOSSLESS_CSV_OPTIONS
        )
        writer.csv(self.path(name), mode="overwrite")
        return self.read_csv(name, df.schema)

    def read_csv(
        self, name: str, schema: StructType | str, *, keep_empty_text: bool = False
    ) -> DataFrame:
        """Read a CSV directory, failing on a mismatched header or malformed value.

        As in most CSV tools, empty strings are read as null unless ``keep_empty_text`` is set.
        """
        reader = self.spark.read.schema(schema).options(**csv.LOSSLESS_CSV_OPTIONS)
        if keep_empty_text:
            # Spark distinguishes "" from an unquoted empty field only if nullValue matches no data.
            reader = reader.option("nullValue", uuid4().hex)
        return reader.csv(
            self._finished(name), multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        files.write_text(self.spark, self.path(name), text)

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON document."""
        self.write_text(f"{name}.json", json.dumps(content, indent=2))

    def read_note(self, name: str) -> dict:
        """Read a JSON document, returning an empty dict if it is missing or partially written."""
        path = self.path(f"{name}.json")
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}

    def _finished(self, name: str) -> str:
        if not self.has(name):
            raise NotStoredError(
                f"Table {name!r} is missing or incomplete at {self.path(name)}."
            )
        return self.path(name)
