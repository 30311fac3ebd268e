"""Keyed rollup tables on plain Parquet, with atomic commits and snapshot isolation.

Each change writes to a new directory and then publishes a version: a small manifest listing each
day's layers and their row counts. Layers are merged on read, keeping the newest row for each key.
Published files are immutable, so a failed write loses no data and a running report keeps reading
the version it started with::

    versions/0000000002.json        "days": {"2025-10-15": [["...1-3fa1", 900], ["...2-9c07", 4]]}
    data/write=0000000001-3fa1/
    data/write=0000000002-9c07/

Writes cluster rows by day instead of creating a partition per day. A small change spanning many
days therefore produces one file, while reads of a large one use Parquet statistics to skip days.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adtally.functions.clock import is_date_in_days, utc_date
from adtally.operators.timeline import count_rows_by_date
from adtally.schemas import DATE, TEXT
from adtally.sources import files
from adtally.sources.layers import count_layers_to_keep
from adtally.sources.parquet import conform_to_schema, create_empty_df, write_parquet

_DATE_COLUMN = "event_date"
_ADOPTED = ""

# A write ID and that write's row count for one day.
Layer = tuple[str, int]


@dataclass(frozen=True)
class Version:
    """A manifest of each day's layers, oldest first.

    An empty write ID refers to the adopted table at ``history``.
    """

    number: int = 0
    days: Mapping[str, Sequence[Layer]] = field(default_factory=dict)
    history: str | None = None

    def followed_by(self, layers_by_day: Mapping[str, Sequence[Layer]]) -> "Version":
        return replace(
            self, number=self.number + 1, days={**self.days, **layers_by_day}
        )

    def only(self, days: Collection[str]) -> "Version":
        return replace(self, days={day: self.days[day] for day in days})

    def days_by_write(self) -> dict[str, list[str]]:
        days_by_write_id = defaultdict(list)
        for day, layers in self.days.items():
            for write_id, _ in layers:
                days_by_write_id[write_id].append(day)
        return days_by_write_id


class RollupTable:
    """A table that is unique on ``keys``, which must include ``event_date`` or ``event_hour``.

    Supports one writer at a time and any number of concurrent readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema
        self.keys = list(keys)
        self._versions = files.Journal(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the latest published version number."""
        return self._versions.last_number()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest). Later changes are not visible."""
        return self._scan(self._published(version))

    def changed_days(self, since: int, until: int) -> DataFrame:
        """Read version ``until``, restricted to the days written after version ``since``."""
        old_version = self._published(since)
        new_version = self._published(until)
        changed = [
            day
            for day, layers in new_version.days.items()
            if layers != old_version.days.get(day)
        ]
        return self._scan(new_version.only(changed))

    def adopt(self, history: str) -> int:
        """Register an existing Parquet table as the first version, without copying or changing it.

        Each day is read from that table until enough changes accumulate to rewrite the day.
        """
        history = files.resolve_existing_path(self.spark, history)
        history_df = self.spark.read.schema(self.schema).parquet(history)
        row_counts = count_rows_by_date(
            history_df.select(self.day().alias(_DATE_COLUMN))
        )
        return self.publish(
            Version(1, {day: [(_ADOPTED, n)] for day, n in row_counts.items()}, history)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df`` and return the new version number."""
        empty_version = Version(self.version())
        return self.publish(empty_version.followed_by(self._write(df, empty_version)))

    def replace_days(self, df: DataFrame) -> int:
        """Overwrite the days present in ``df``, leaving other days unchanged."""
        current = self._published()
        return self.publish(current.followed_by(self._write(df, current)))

    def upsert(self, df: DataFrame) -> int:
        """Insert rows with new keys, replace rows with matching keys and keep all others."""
        return self.publish(self.draft_upsert(df))

    def draft_upsert(self, df: DataFrame) -> Version | None:
        """Stage an upsert and return its unpublished version, or ``None`` if ``df`` is empty.

        ``df`` is evaluated once and adds a layer to each affected day. An older layer is compacted
        only when the newer layers reach half its size, so the cost of an upsert is roughly
        proportional to the number of changed rows.
        """
        current = self._published()
        new_layers = self._write(df, current)
        base_layers, delta_layers = {}, {}
        for day, [new_layer] in new_layers.items():
            layers = current.days.get(day, [])
            keep_count = count_layers_to_keep(
                [row_count for _, row_count in layers], new_layer[1]
            )
            base_layers[day], delta_layers[day] = layers[:keep_count], [
                *layers[keep_count:],
                new_layer,
            ]
        if layers_to_compact := {
            day: layers for day, layers in delta_layers.items() if len(layers) > 1
        }:
            delta_layers |= self._write(
                self._scan(replace(current, days=layers_to_compact)), current
            )
        draft = current.followed_by(
            {day: [*base_layers[day], *delta_layers[day]] for day in new_layers}
        )
        return draft if new_layers else None

    def publish(self, draft: Version | None) -> int:
        """Commit ``draft``. Fails if the table has changed since the draft was started."""
        if draft is None:
            return self.version()
        return self._versions.add(asdict(draft), after=draft.number - 1)

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List directories from past versions that the last ``keep_versions`` do not reference.

        The table never deletes files; pass this list to the retention job.
        """
        if keep_versions < 1:
            raise ValueError("The current version has to be kept")
        latest_version = self.version()
        write_ids = files.list_partition_values(self.spark, f"{self.path}/data")
        superseded_ids = {
            write_id
            for write_id in write_ids
            if int(write_id.partition("-")[0]) <= latest_version
        }
        for version in range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        ):
            superseded_ids.difference_update(self._published(version).days_by_write())
        return sorted(map(self._folder, superseded_ids))

    def day(self) -> Column:
        """Return a column expression for each row's event date."""
        return (
            F.col(_DATE_COLUMN) if _DATE_COLUMN in self.keys else utc_date("event_hour")
        )

    def _published(self, version: int | None = None) -> Version:
        return Version(**self._versions.read(version))

    def _write(self, df: DataFrame, current: Version) -> dict[str, list[Layer]]:
        write_id = f"{current.number + 1:010d}-{uuid.uuid4().hex}"
        output_path = self._folder(write_id)
        dated_df = conform_to_schema(df, self.schema).withColumn(
            _DATE_COLUMN, self.day()
        )
        write_parquet(
            dated_df.hint("rebalance", _DATE_COLUMN),
            output_path,
            sort_by=[_DATE_COLUMN, *self.keys],
        )
        row_counts = count_rows_by_date(
            self.spark.read.schema(dated_df.schema).parquet(output_path)
        )
        return {day: [(write_id, row_count)] for day, row_count in row_counts.items()}

    def _scan(self, version: Version) -> DataFrame:
        """Read single-layer days directly and deduplicate the rest to the latest row per key."""
        multi_layer_days = {
            day for day, layers in version.days.items() if len(layers) > 1
        }
        df = self._layers(version.only(version.days.keys() - multi_layer_days))
        if multi_layer_days:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("write"))
            )
            ranked_df = self._layers(version.only(multi_layer_days)).withColumn(
                "age", recency_rank
            )
            df = df.union(ranked_df.filter("age = 1").drop("age"))
        return df.drop("write")

    def _layers(self, version: Version) -> DataFrame:
        """Read all layers without deduplicating, with each row's write ID in column ``write``."""
        layer_schema = StructType([*self.schema, StructField("write", TEXT)])
        days_by_write = version.days_by_write()
        df = create_empty_df(self.spark, layer_schema)
        if adopted_days := days_by_write.pop(_ADOPTED, None):
            history_df = self.spark.read.schema(self.schema).parquet(version.history)
            adopted_df = history_df.filter(is_date_in_days(self.day(), adopted_days))
            df = conform_to_schema(
                adopted_df.withColumn("write", F.lit(_ADOPTED)), layer_schema
            )
        if days_by_write:
            non_date_fields = [
                column for column in layer_schema if column.name != _DATE_COLUMN
            ]
            reader = self.spark.read.schema(
                StructType([*non_date_fields, StructField(_DATE_COLUMN, DATE)])
            )
            reader = reader.option("basePath", f"{self.path}/data")
            written_df = reader.parquet(*map(self._folder, days_by_write)).filter(
                is_date_in_days(_DATE_COLUMN, version.days)
            )
            active_layers_sql = ", ".join(
                f"'{write_id} {day}'"
                for write_id in days_by_write
                for day in days_by_write[write_id]
            )
            active_df = written_df.filter(
                f"concat_ws(' ', write, {_DATE_COLUMN}) IN ({active_layers_sql})"
            )
            df = df.union(conform_to_schema(active_df, layer_schema))
        return df

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/write={write_id}"
