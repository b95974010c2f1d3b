"""Names and readers for the files that the queries expect in the input folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.plans import trips
from curbline.sources.files import follow_files, read_file

# Each input is stored as <name>.parquet, either a single file or a folder of files.
MONTH = "yellow_trips"
NEXT_MONTH = "yellow_trips_next"
EARLIER_LOAD = "raw_trips"
FEED = "trip_feed"
BATCH_MANIFESTS = "feed_batches"
ZONES = "taxi_zones"
CODES = "trip_codes"

# Start dates of the month covered by MONTH and of its last full week, the forecast holdout.
MONTH_START = date(2023, 1, 1)
LAST_WEEK_START = date(2023, 1, 25)


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_file(self.spark, self.path(name))

    def follow(self, name: str, schema: StructType) -> DataFrame:
        return follow_files(self.spark, self.path(name), schema)

    def staged(self, name: str = MONTH) -> DataFrame:
        return trips.stage(self.read(name))

    def labelled(self, name: str = MONTH) -> DataFrame:
        return trips.labelled(self.read(name))

    def valid(self, name: str = MONTH) -> DataFrame:
        return trips.valid(self.read(name))

    def clean(self, name: str = MONTH) -> DataFrame:
        """Return clean trips directly from the file; only the columns a query uses are cast."""
        return trips.clean_from_source(self.read(name))
