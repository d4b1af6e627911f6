"""Parquet storage for prepared data and the scaling parameters used to produce it.

Prepared rows have a key, a ``split``, a ``label`` and the standardized ``features`` array.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.scaling import Scaling
from riskloom.operators.splitting import SPLITS, count_rows_by_split
from riskloom.runtime import default_setting
from riskloom.sources.filesystem import Folder
from riskloom.sources.tables import read_parquet, write_table

# The manifest acts as a commit marker. It is written last, inside the table folder, so starting an
# overwrite removes it and its presence means the write completed.
_MANIFEST_FILE = "_manifest.json"

# A write task sorts its rows by partition unless this limit exceeds the number of output partitions.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class _Store:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    def read(self, split: str | None = None) -> DataFrame:
        """Read all rows, or a single split using partition pruning."""
        df = read_parquet(
            self.spark, self.path, StructType.fromJson(self._manifest()["schema"])
        )
        if split is None:
            return df
        if split not in SPLITS:
            raise ValueError(f"Unknown split {split!r}; choose from {SPLITS}")
        return df.filter(F.col("split") == split).drop("split")

    def scaling(self) -> Scaling:
        """Return the scaling parameters used to standardize the stored features."""
        return Scaling(**self._manifest()["scaling"])

    def _manifest(self) -> dict:
        manifest = self._folder.read_json(_MANIFEST_FILE)
        if manifest is None:
            raise FileNotFoundError(f"{self.path} holds no completely written splits")
        return manifest

    def _publish(self, stored_df: DataFrame, scaling: Scaling, **metadata) -> None:
        manifest = {
            "schema": stored_df.schema.jsonValue(),
            "scaling": asdict(scaling),
            **metadata,
        }
        self._folder.publish_json(_MANIFEST_FILE, manifest)


class SplitStore(_Store):
    """Stores the train, validation and test splits in ``<root>/splits``, partitioned by ``split``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, f"{root}/splits")
        self.root = root

    def write(
        self, prepared_df: DataFrame, scaling: Scaling, recipe: dict | None = None
    ) -> None:
        """Overwrite the splits. ``recipe`` records the input and settings for ``is_current``."""
        with default_setting(
            prepared_df.sparkSession, _MAX_WRITERS_SETTING, str(len(SPLITS) + 1)
        ):
            stored_df = write_table(prepared_df, self.path, ["split"])
        row_counts = count_rows_by_split(stored_df)
        self._publish(
            stored_df, scaling, recipe=recipe, sizes=row_counts, bytes=self._bytes()
        )

    def sizes(self) -> dict[str, int]:
        """Return the row count of each split."""
        return self._manifest()["sizes"]

    def is_current(self, recipe: dict) -> bool:
        """Return whether the splits were fully written from ``recipe`` and are unchanged in size."""
        try:
            manifest = self._manifest()
        except (FileNotFoundError, ValueError):
            return False
        recipe_matches = manifest["recipe"] == json.loads(json.dumps(recipe))
        return recipe_matches and manifest["bytes"] == self._bytes()

    def _bytes(self) -> dict[str, int]:
        return {split: self._folder.size(f"split={split}") for split in SPLITS}


class PeriodStore(_Store):
    """Stores incrementally loaded splits in ``<root>/periods``, partitioned by period and split."""

    def __init__(self, spark: SparkSession, root: str, period: str) -> None:
        super().__init__(spark, f"{root}/periods")
        self.period = period

    def write(self, prepared_df: DataFrame, scaling: Scaling) -> None:
        """Overwrite the store with the given periods and save the scaling for all later periods."""
        self._publish(
            write_table(prepared_df, self.path, [self.period, "split"]), scaling
        )

    def write_period(self, prepared_df: DataFrame, value: int) -> None:
        """Add or overwrite one period's partition and all its splits, leaving other periods intact."""
        schema = StructType.fromJson(self._manifest()["schema"])
        period_df = (
            prepared_df.select(*schema.names)
            .filter(F.col(self.period) == value)
            .drop(self.period)
        )
        write_table(period_df, f"{self.path}/{self.period}={int(value)}", ["split"])
