"""CSV tables with headers, stored at stable paths that external tools can read.

Each table is a flat directory of CSV files. A new version is staged under the sibling ``_versions_of_<name>/``
directory and swapped in with two renames. The previous version is archived there for a retention job to remove.
"""

import json
import uuid
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattvane.errors import MissingTableError
from wattvane.sources.files import StoragePath

# Use standard CSV quoting and preserve whitespace, line breaks and empty strings.
_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so limit their size.
_WRITE_OPTIONS = {**_FORMAT, "maxRecordsPerFile": 1_000_000}
# With a null sentinel that never occurs, unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {
    **_FORMAT,
    "multiLine": "true",
    "nullValue": "\0",
    "enforceSchema": "false",
}
_METADATA_FILE = "_table.json"


class CsvTable:
    """A CSV table stored at ``path``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        parent, name = split(self.path)
        self._versions = join(parent, f"_versions_of_{name}")
        self._outgoing = f"{self._versions}/outgoing"

    def exists(self) -> bool:
        return self._folder() is not None

    @property
    def version(self) -> str | None:
        """The current version ID, unique to each write."""
        data_dir = self._folder()
        return data_dir and self._description(data_dir)["version"]

    def read(self) -> DataFrame:
        """Read the current version using the schema it was written with."""
        data_dir = self._folder()
        if data_dir is None:
            raise MissingTableError(f"No table has been written to {self.path}")
        return self._scan(
            data_dir, StructType.fromJson(self._description(data_dir)["schema"])
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table unless ``df`` is empty, and return the written rows."""
        self._settle()
        version = uuid.uuid4().hex
        staging_dir = f"{self._versions}/{version}"
        df.write.save(staging_dir, "csv", **_WRITE_OPTIONS)
        staged_df = self._scan(staging_dir, df.schema)
        if staged_df.isEmpty():
            return staged_df
        metadata = {"version": version, "schema": df.schema.jsonValue()}
        StoragePath(self.spark, f"{staging_dir}/{_METADATA_FILE}").create_text(
            json.dumps(metadata)
        )
        current_path = StoragePath(self.spark, self.path)
        try:
            if current_path.exists():
                current_path.move_to(self._outgoing)
            StoragePath(self.spark, staging_dir).move_to(self.path)
        finally:
            self._settle()
        return self._scan(self.path, df.schema)

    def _settle(self) -> None:
        """Archive the previous version, or roll back to it if the swap did not complete."""
        outgoing_path = StoragePath(self.spark, self._outgoing)
        if outgoing_path.exists():
            was_replaced = StoragePath(self.spark, self.path).exists()
            outgoing_path.move_to(
                f"{self._versions}/{uuid.uuid4().hex}" if was_replaced else self.path
            )

    def _folder(self) -> str | None:
        """Return the current data directory, if any. After a crash between the two renames, this is ``outgoing``."""
        data_dir = (
            self.path if StoragePath(self.spark, self.path).exists() else self._outgoing
        )
        return (
            data_dir
            if StoragePath(self.spark, data_dir).holds(_METADATA_FILE)
            else None
        )

    def _description(self, data_dir: str) -> dict:
        return json.loads(
            StoragePath(self.spark, f"{data_dir}/{_METADATA_FILE}").read_text()
        )

    def _scan(self, data_dir: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(data_dir, "csv", schema, **_READ_OPTIONS)
