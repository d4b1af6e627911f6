"""A file-based table with one row per key, for results that are upserted across runs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import get_latest_records
from riskloom.sources.filesystem import Folder

# JSON timestamps default to millisecond precision, which could change which record is the latest.
_FILE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_UPDATE_COLUMN = "update_no"
_FOLDERS_PER_MERGE = 8


class KeyedTable:
    """A merge-on-read table that returns the row with the greatest ``order_by`` for each ``key``.

    On a tie, or without ``order_by``, the latest update takes precedence, so upserts are
    idempotent. Once eight updates of similar size accumulate, they are compacted into one, so the
    folder count and write amplification grow only logarithmically with table size.

    Each update writes a new folder and then commits a small version file listing the active
    folders. Data files are immutable, so a failure at any point leaves the previous version
    intact. Only one writer at a time is supported, and the first update defines the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._key = list(key)
        self._order = [*order_by, _UPDATE_COLUMN]
        self._format = file_format
        self._versions = Folder(spark, f"{self._root.path}/_versions")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the key values in ``among``.

        The returned DataFrame is a snapshot and is not affected by later updates.
        """
        version = self._current_version()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._root.path} yet")
        df = self._read(version, version["folders"])
        if among is not None:
            join_key = F.struct(*among.columns).alias("_wanted")
            df = lookup_join(
                df.select("*", join_key), among.select(join_key).distinct(), ["_wanted"]
            )
        return get_latest_records(df.drop("_wanted"), self._key, self._order).drop(
            _UPDATE_COLUMN
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Append the latest record per key from ``df`` and return those records as stored."""
        version = self._current_version() or {"number": 0, "folders": []}
        version["number"] += 1
        incoming_df = df.withColumn(_UPDATE_COLUMN, F.lit(version["number"]))
        schema = StructType.fromJson(
            version.setdefault("schema", incoming_df.schema.jsonValue())
        )
        conformed_df = incoming_df.select(
            *[F.col(field.name).cast(field.dataType) for field in schema]
        )
        new_folder = self._write(conformed_df, version)
        folders = version["folders"]
        folders.append(new_folder)
        if count := _count_folders_to_compact([folder["bytes"] for folder in folders]):
            folders[-count:] = [
                self._write(self._read(version, folders[-count:]), version)
            ]
        self._versions.publish_json(_version_file_name(version["number"]), version)
        return self._read(version, [new_folder]).drop(_UPDATE_COLUMN)

    def unused_folders(self) -> list[str]:
        """List compacted or failed update folders, which a retention job may delete between updates."""
        version = self._current_version() or {"folders": []}
        update_folders = {
            name for name in self._root.names() if name.startswith("update-")
        }
        unreferenced_folders = update_folders - {
            folder["name"] for folder in version["folders"]
        }
        return [f"{self._root.path}/{name}" for name in sorted(unreferenced_folders)]

    def _current_version(self) -> dict | None:
        """Return the latest version's metadata, or None if nothing has been committed.

        Version numbers are contiguous, so an exponential search avoids a directory listing.
        """
        version_number, step = 0, 1
        while step:
            if self._versions.contains(_version_file_name(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return self._versions.read_json(_version_file_name(version_number))

    def _write(self, df: DataFrame, version: dict) -> dict:
        folder_name = f"update-{version['number']:08d}-{uuid.uuid4().hex[:8]}"
        latest_df = get_latest_records(df, self._key, self._order)
        latest_df.write.save(
            f"{self._root.path}/{folder_name}", self._format, **_FILE_OPTIONS
        )
        return {"name": folder_name, "bytes": self._root.size(folder_name)}

    def _read(self, version: dict, folders: Sequence[dict]) -> DataFrame:
        paths = [f"{self._root.path}/{folder['name']}" for folder in folders]
        schema = StructType.fromJson(version["schema"])
        return self._spark.read.load(
            paths, self._format, schema, mode="FAILFAST", **_FILE_OPTIONS
        )


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest folders to compact, or 0 if no compaction is needed.

    Picks the largest count, at least eight, for which no folder exceeds half the combined size.
    """
    candidate_counts = range(len(sizes), _FOLDERS_PER_MERGE - 1, -1)
    return next(
        (
            count
            for count in candidate_counts
            if 2 * max(sizes[-count:]) <= sum(sizes[-count:])
        ),
        0,
    )
