"""Explicit schemas for the staged datasets and the star schema tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A staged JSON Lines dataset whose files are normally nested ``depth`` directories below its root."""

    name: str
    schema: StructType
    depth: int


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table in the lake, stored in the directory ``name``."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to its schema. Raises if a column is missing."""
        return df.select(*self.columns).to(self.schema)


# Field names and types of the two source feeds, as sent by the upstream producers.
SONG_DATA = Dataset(
    "song_data",
    schema_of(
        artist_id=STRING,
        artist_latitude=DOUBLE,
        artist_location=STRING,
        artist_longitude=DOUBLE,
        artist_name=STRING,
        duration=DOUBLE,
        num_songs=LONG,
        song_id=STRING,
        title=STRING,
        year=LONG,
    ),
    depth=3,
)
LOG_DATA = Dataset(
    "log_data",
    schema_of(
        artist=STRING,
        auth=STRING,
        firstName=STRING,
        gender=STRING,
        itemInSession=LONG,
        lastName=STRING,
        length=DOUBLE,
        level=STRING,
        location=STRING,
        method=STRING,
        origSong=STRING,
        page=STRING,
        registration=DOUBLE,
        sessionId=LONG,
        song=STRING,
        status=LONG,
        ts=LONG,
        userAgent=STRING,
        userId=STRING,
    ),
    depth=2,
)
DATASETS = {dataset.name: dataset for dataset in (SONG_DATA, LOG_DATA)}


def get_dataset(name: str) -> Dataset:
    """Look up a staged dataset by name. Schemas are never inferred, so unknown names raise ``ValueError``."""
    if name not in DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}"
        )
    return DATASETS[name]


DATE_PARTITION_COLUMNS = ("year", "month", "day")

# Downstream consumers depend on these table and column names.
DIM_SONG = Table(
    "dim_song",
    schema_of(
        song_id=STRING, title=STRING, artist_id=STRING, year=LONG, duration=DOUBLE
    ),
    ("year",),
)
DIM_ARTIST = Table(
    "dim_artist",
    schema_of(
        artist_id=STRING,
        artist_name=STRING,
        artist_location=STRING,
        artist_latitude=DOUBLE,
        artist_longitude=DOUBLE,
    ),
)
DIM_USER = Table(
    "dim_user",
    schema_of(
        userId=INT, firstName=STRING, lastName=STRING, gender=STRING, level=STRING
    ),
)
_TIME_COLUMNS = dict(
    time_id=STRING, startTs=TIMESTAMP, year=INT, month=INT, day=INT, hour=INT
)
DIM_TIME = Table(
    "dim_time", schema_of(**_TIME_COLUMNS, isWeekend=BOOLEAN), DATE_PARTITION_COLUMNS
)
DIM_TIME_LEGACY = Table(
    "dim_time", schema_of(**_TIME_COLUMNS, isWeekend=STRING), DATE_PARTITION_COLUMNS
)
FACT_SONGPLAYS = Table(
    "fact_songplays",
    schema_of(
        time_id=STRING,
        startTs=TIMESTAMP,
        userId=INT,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        sessionId=LONG,
        location=STRING,
        userAgent=STRING,
        year=INT,
        month=INT,
        day=INT,
    ),
    DATE_PARTITION_COLUMNS,
)
STAR_TABLES = (DIM_SONG, DIM_ARTIST, DIM_USER, DIM_TIME, FACT_SONGPLAYS)

# Plays whose title is not in the catalog yet (late-arriving dimension).
PENDING_PLAYS = Table(
    "pending_plays",
    schema_of(
        song=STRING,
        startTs=TIMESTAMP,
        userId=INT,
        level=STRING,
        sessionId=LONG,
        location=STRING,
        userAgent=STRING,
        year=INT,
        month=INT,
        day=INT,
    ),
    DATE_PARTITION_COLUMNS,
)

# Tombstones for permanently deleted data, so later jobs don't re-ingest it from the staging area.
ERASED_USERS = Table("erased_users", schema_of(userId=INT))
RETENTION_CUTOFFS = Table("retention_cutoffs", schema_of(cutoff=DATE))
