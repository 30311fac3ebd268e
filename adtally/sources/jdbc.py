"""Parallel JDBC reads and writes for event and rollup tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import datetime
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adtally.functions.clock import from_micros, to_micros
from adtally.schemas import EVENTS, TIMESTAMP, TEXT
from adtally.scratch import checkpoint, shared_folder, workspace
from adtally.session import MissingSettingError, is_local
from adtally.sources.files import is_mounted, get_java_class
from adtally.sources.parquet import conform_to_schema

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.adtally.jdbc."

_WRITE_ATTEMPTS = 3
_BATCH_SIZE = "10000"

# Timestamp storage types: time-zone-aware, naive UTC, or microseconds since the epoch.
ZONED = "TIMESTAMP WITH TIME ZONE"
CLOCK = "TIMESTAMP"
MICROS = "BIGINT"

# SQLSTATE codes for "table not found" in PostgreSQL, Derby, Db2 and ODBC-style databases.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42704", "42S02")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with ``properties`` such as ``user`` and ``password``.

    ``connections`` limits how many tasks connect concurrently. ``slices`` is the number of read
    partitions, by default one per connection; increase it to keep each query and result set small.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    slices: int | None = None

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise MissingSettingError(
                f"A JDBC URL is required: set {SETTINGS_PREFIX}url"
            )

    @classmethod
    def from_session(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create an instance from ``spark.adtally.jdbc.*``, optionally overriding the ``url``.

        Supported settings are ``url``, ``user``, ``password``, ``connections`` and ``slices``.
        """

        def get_settings(*keys: str) -> dict[str, str]:
            settings = {
                key: spark.conf.get(SETTINGS_PREFIX + key, None) for key in keys
            }
            return {key: value for key, value in settings.items() if value is not None}

        limits = {
            key: int(value)
            for key, value in get_settings("connections", "slices").items()
        }
        return cls(
            url or get_settings("url").get("url"),
            get_settings("user", "password"),
            **limits,
        )

    @property
    def is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def lossless_time_type(self, spark: SparkSession) -> str:
        """Return the native timestamp type, or :data:`MICROS` if it cannot store DST gap times.

        Derby converts all timestamps through its JVM's default time zone.
        """
        if self.is_postgresql:
            return ZONED
        jvm_zone = get_java_class(spark, "java.time.ZoneId").systemDefault()
        has_dst_gaps = (
            self.url.startswith("jdbc:derby:")
            and not jvm_zone.getRules().isFixedOffset()
        )
        return MICROS if has_dst_gaps else CLOCK

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a ``java.sql.Connection`` for statements that Spark's JDBC API does not support."""
        properties = get_java_class(spark, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = get_java_class(spark, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Create a temporary, empty embedded Derby database. Requires a local session."""
    if not is_local(spark) or not is_mounted(spark, shared_folder(spark)):
        raise MissingSettingError(
            f"A cluster needs a database server: set {SETTINGS_PREFIX}url"
        )
    system = get_java_class(spark, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with workspace(spark) as temp_dir:
        url = f"jdbc:derby:{urlparse(temp_dir).path}/database"
        with Database(f"{url};create=true").connect(spark):
            pass
        try:
            yield Database.from_session(spark, url)
        finally:
            try:
                get_java_class(spark, "java.sql.DriverManager").getConnection(
                    f"{url};shutdown=true"
                )
            except Py4JJavaError as error:
                # Derby signals a successful shutdown by raising an exception with this SQLSTATE.
                if error.java_exception.getSQLState() != "08006":
                    raise


def resolve_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager:
    """Use ``database``, falling back to the session's configured one, then to a temporary one."""
    if database is not None or spark.conf.get(SETTINGS_PREFIX + "url", None):
        return nullcontext(database or Database.from_session(spark))
    return trial_database(spark)


@dataclass
class JdbcTable:
    """A JDBC table with primary key ``keys``. Only the ``nullable`` columns allow nulls.

    ``stored_names`` maps ``schema`` column names to their names in an existing table where they
    differ, for example ``{"event_time": "timestamp"}``.

    An existing table's timestamp types are read from its metadata, treating plain ``TIMESTAMP`` as
    UTC. A new table uses ``time_type``, which defaults to :meth:`~Database.lossless_time_type`.

    Most databases ignore trailing spaces when comparing keys. On those databases, a new table also
    includes the length of each ``free_text_keys`` column in its primary key.
    """

    spark: SparkSession
    database: Database
    name: str
    schema: StructType = field(default_factory=lambda: EVENTS)
    keys: Sequence[str] = ("event_id",)
    nullable: Sequence[str] = ()
    stored_names: Mapping[str, str] = field(default_factory=dict)
    time_type: str | None = None
    free_text_keys: Sequence[str] = ()

    def create_if_absent(self) -> None:
        if self._stored_types() is None:
            length_keys = [] if self.database.is_postgresql else self.free_text_keys
            length_cols = [f'"{key}_length"' for key in length_keys]
            column_defs = [
                *map(self._definition, self.schema),
                *(f"{name} INT NOT NULL" for name in length_cols),
            ]
            primary_key = ", ".join([*map(self._quoted, self.keys), *length_cols])
            self._execute(
                f"CREATE TABLE {self.name} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"
            )

    def append(self, df: DataFrame) -> None:
        """Insert rows whose keys are not yet in the table. Each task writes a sorted key range.

        A task can commit and still be reported lost, so its retry hits a primary key violation.
        A failed write is therefore retried with only the rows that are still missing.
        """
        self.create_if_absent()
        df = conform_to_schema(df, self.schema)
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            try:
                return self._insert(self._missing(df))
            except Py4JJavaError:
                if attempt == _WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "Write %d to %s failed; resuming", attempt, self.name, exc_info=True
                )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys, update rows with matching keys and leave the rest unchanged.

        Tasks write to a staging table unique to this call, which a single ``MERGE`` then applies,
        so readers see the change atomically.
        """
        self.create_if_absent()
        timestamp_types = self._time_types()
        length_keys = self._measured_keys()
        staging_table = replace(
            self,
            name=f"{self.name}_{uuid.uuid4().hex[:12]}",
            time_type=next(iter(timestamp_types.values()), None),
            free_text_keys=length_keys,
        )
        columns, keys = (
            [*map(self._quoted, names), *(f'"{key}_length"' for key in length_keys)]
            for names in (self.schema.names, self.keys)
        )
        merge_condition = " AND ".join(f"stored.{key} = fresh.{key}" for key in keys)
        set_clause = ", ".join(
            f"{name} = fresh.{name}" for name in columns if name not in keys
        )
        insert_values = ", ".join(f"fresh.{name}" for name in columns)
        staging_table.create_if_absent()
        try:
            staging_table.append(df)
            self._execute(
                f"MERGE INTO {self.name} stored USING {staging_table.name} fresh ON {merge_condition} "
                f"WHEN MATCHED THEN UPDATE SET {set_clause} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({insert_values})"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table.name}")

    def read(
        self,
        split_points: Sequence[str] | None = None,
        watermarks: Mapping[str, datetime] | None = None,
    ) -> DataFrame:
        """Read the table, range-partitioned on the first key column at ``split_points``.

        The default split points divide the UUID space evenly. The first and last ranges are
        unbounded, so every row is in exactly one partition regardless of key format. ``watermarks``
        maps timestamp columns to exclusive lower bounds, which are pushed down to the database.
        """
        if split_points is None:
            num_partitions = self.database.slices or self.database.connections
            split_points = [
                str(uuid.UUID(int=(index << 128) // num_partitions))
                for index in range(1, num_partitions)
            ]
        partition_col = self._quoted(self.keys[0])
        timestamp_types = self._time_types()
        literals = [
            "'" + bound.replace("'", "''") + "'" for bound in sorted(set(split_points))
        ]
        lower_bounds = ["1 = 1", *(f"{partition_col} >= {bound}" for bound in literals)]
        upper_bounds = [*(f"{partition_col} < {bound}" for bound in literals), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]

        watermark_filters = [
            f"{self._quoted(name)} > {_format_timestamp_literal(ts, timestamp_types[name])}"
            for name, ts in (watermarks or {}).items()
        ]
        columns = ", ".join(
            self._selected(name, timestamp_types.get(name))
            for name in self.schema.names
        )
        subquery = f"(SELECT {columns} FROM {self.name} WHERE {' AND '.join(['1 = 1', *watermark_filters])}) part"
        raw_df = self.spark.read.jdbc(
            self.database.url,
            subquery,
            predicates=predicates,
            properties=self._options(),
        ).withColumnsRenamed(
            {stored_name: name for name, stored_name in self.stored_names.items()}
        )
        decoded_df = raw_df.withColumns(
            {
                name: _decode_column(name, sql_type)
                for name, sql_type in timestamp_types.items()
            }
        )
        return conform_to_schema(decoded_df, self.schema).coalesce(
            self.database.connections
        )

    def _missing(self, df: DataFrame) -> DataFrame:
        existing_keys = self.read().select(*self.keys)
        if existing_keys.isEmpty():
            return df
        # Snapshot the keys before writing, or a retried task would see other tasks' new inserts.
        return df.join(checkpoint(existing_keys), list(self.keys), "left_anti")

    def _insert(self, df: DataFrame) -> None:
        timestamp_cols = {
            name: _encode_column(name, sql_type)
            for name, sql_type in self._time_types().items()
        }
        length_cols = {f"{key}_length": F.length(key) for key in self._measured_keys()}
        encoded_df = df.withColumns(timestamp_cols | length_cols)
        partitioned_df = encoded_df.repartitionByRange(
            self.database.connections, *self.keys
        )
        output_df = partitioned_df.sortWithinPartitions(*self.keys).withColumnsRenamed(
            dict(self.stored_names)
        )
        output_df.write.jdbc(self.database.url, self.name, "append", self._options())

    def _execute(self, statement: str) -> None:
        with self.database.connect(self.spark) as connection:
            connection.createStatement().execute(statement)

    def _options(self) -> dict[str, str]:
        return {
            **self.database.properties,
            "batchsize": _BATCH_SIZE,
            "fetchsize": _BATCH_SIZE,
        }

    def _stored_types(self) -> dict[str, str] | None:
        """Return each column's database type name, or ``None`` if the table does not exist."""
        with self.database.connect(self.spark) as connection:
            try:
                query = f"SELECT * FROM {self.name} WHERE 1 = 0"
                metadata = (
                    connection.createStatement().executeQuery(query).getMetaData()
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return None
                raise
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): metadata.getColumnTypeName(i).upper()
                for i in column_indexes
            }

    def _time_types(self) -> dict[str, str]:
        """Map each timestamp column to :data:`ZONED`, :data:`CLOCK` or :data:`MICROS`."""
        stored_types = self._stored_types() or {}
        timestamp_types = {}
        for column in self.schema:
            if (
                sql_type := stored_types.get(
                    self.stored_names.get(column.name, column.name)
                )
            ) is None:
                raise MissingSettingError(
                    f"No column {self._quoted(column.name)} in {self.name}"
                )
            if column.dataType == TIMESTAMP:
                has_time_zone = sql_type in (ZONED, "TIMESTAMPTZ")
                timestamp_types[column.name] = (
                    ZONED if has_time_zone else CLOCK if "TIME" in sql_type else MICROS
                )
        return timestamp_types

    def _measured_keys(self) -> list[str]:
        stored_types = self._stored_types()
        return [key for key in self.keys if f"{key}_length" in stored_types]

    def _quoted(self, name: str) -> str:
        return f'"{self.stored_names.get(name, name)}"'

    def _selected(self, name: str, sql_type: str | None) -> str:
        column = self._quoted(name)
        return (
            f"CAST({column} AS VARCHAR(40)) AS {column}"
            if sql_type == CLOCK
            else column
        )

    def _definition(self, column: StructField) -> str:
        if column.dataType == TIMESTAMP:
            sql_type = self.time_type or self.database.lossless_time_type(self.spark)
        else:
            sql_type = (
                "VARCHAR(32000)"
                if column.dataType == TEXT
                else column.dataType.simpleString()
            )
        constraint = "" if column.name in self.nullable else " NOT NULL"
        return f"{self._quoted(column.name)} {sql_type}{constraint}"


def _encode_column(name: str, sql_type: str) -> Column:
    """Encode a timestamp column for storage as ``sql_type``.

    Naive timestamps are sent as strings because JDBC would convert them using the JVM time zone.
    """
    if sql_type == CLOCK:
        epoch_offset = f"unix_micros({name}) * INTERVAL '0.000001' SECOND"
        return F.expr(f"CAST(TIMESTAMP_NTZ '1970-01-01' + {epoch_offset} AS STRING)")
    return F.unix_micros(name) if sql_type == MICROS else F.col(name)


def _decode_column(name: str, sql_type: str) -> Column:
    if sql_type == CLOCK:
        return F.concat(F.col(name), F.lit("Z")).cast(TIMESTAMP)
    return F.timestamp_micros(name) if sql_type == MICROS else F.col(name)


def _format_timestamp_literal(timestamp: datetime, sql_type: str) -> str:
    if sql_type == MICROS:
        return str(to_micros(timestamp))
    iso_string = from_micros(to_micros(timestamp)).isoformat(" ", "microseconds")
    return f"CAST('{iso_string if sql_type == ZONED else iso_string.removesuffix('+00:00')}' AS {sql_type})"
