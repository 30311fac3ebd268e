"""Append-only tables partitioned by day: the event log, ingestion log and quarantine.

Each append has a sequence number. Compaction rewrites a day into fewer files, then commits a
journal entry recording which appends those files supersede. Streaming reads ignore paths that
start with an underscore, so compacted rows are never reprocessed as new data::

    utc_date=2025-10-15/append=1/               superseded
    utc_date=2025-10-15/append=3/               superseded
    utc_date=2025-10-15/append=5/
    _compacted/7be2/utc_date=2025-10-15/
    _compactions/0000000001.json                {"2025-10-15": ["7be2", 4]}
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from adtally.functions.clock import Span, day_number, is_timestamp_in_days, utc_date
from adtally.operators.timeline import count_rows_by_date
from adtally.sources import files
from adtally.sources.parquet import (
    conform_to_schema,
    create_empty_df,
    stream_parquet,
    write_parquet,
)

_DATE_COLUMN = "utc_date"
_APPEND_COLUMN = "append"


class LogTable:
    """A Parquet table partitioned by the UTC date of ``time_column`` and created on first use.

    Supports one appending job, one compaction job and any number of readers concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        self.sort_by = sort_by
        self._history_file = f"{path}/_history.json"
        self._appends = files.Journal(spark, f"{path}/_appends")
        self._compactions = files.Journal(spark, f"{path}/_compactions")

    def adopt(self, history: str) -> None:
        """Register an existing Parquet table as this log's history, without copying or changing it.

        Missing columns are read as null. This can only be called once per log.
        """
        files.create_json(
            self.spark,
            self._history_file,
            files.resolve_existing_path(self.spark, history),
        )

    def history(self) -> str | None:
        """Return the path of the adopted table, or ``None`` if there is none."""
        has_history = files.exists(self.spark, self._history_file)
        return files.read_json(self.spark, self._history_file) if has_history else None

    def append(self, df: DataFrame, batch: Column | None = None) -> None:
        """Append ``df`` without deduplicating it. Missing columns are read as null.

        Each value of ``batch`` is written to separate files, as if it were appended on its own.
        """
        input_columns = set(df.columns)
        typed_df = conform_to_schema(
            df, [column for column in self.schema if column.name in input_columns]
        )
        append_number = self._appends.add(
            {"finished": False}, after=self._appends.last_number()
        )
        partition_columns = {
            _DATE_COLUMN: utc_date(self.time_column),
            _APPEND_COLUMN: F.lit(append_number),
        }
        if batch is not None:
            partition_columns["batch"] = batch
        write_parquet(
            typed_df.withColumns(partition_columns),
            self.path,
            list(partition_columns),
            self.sort_by,
        )
        self._appends.add({"finished": True}, after=append_number)

    def last_append(self) -> int:
        """Return a high-water mark covering all started appends. Any later append exceeds it."""
        return self._appends.last_number()

    def last_settled_append(self) -> int:
        """Return a high-water mark that excludes any append that may still be writing."""
        last_number = self._appends.last_number()
        return last_number - (not self._appends.read(last_number).get("finished", True))

    def appended_after(self, number: int) -> DataFrame:
        """Read appends after ``number``, including unfinished ones, without listing other files."""
        compactions = self._compactions.read()
        folders = []
        for day in self._stored_days(compactions):
            is_superseded = day in compactions and compactions[day][1] > number
            folders += (
                self._folders(day, compactions)
                if is_superseded
                else self._after(day, number)
            )
        return self._scan(folders)

    def read(self, adopted: bool = True) -> DataFrame:
        """Read all rows, excluding the adopted table if ``adopted`` is false."""
        return self._days(lambda _day: True, adopted)

    def during(self, span: Span, adopted: bool = True) -> DataFrame:
        """Read the rows within ``span``. Other partitions are pruned before file listing."""
        return self._days(span.touches, adopted).filter(span.contains(self.time_column))

    def on_dates(self, dates: Collection[date | str]) -> DataFrame:
        """Read the given UTC dates. Other partitions are pruned before file listing."""
        target_days = set(map(str, dates))
        return self._days(target_days.__contains__, True).filter(
            is_timestamp_in_days(self.time_column, target_days)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and future rows, regardless of which job appends them."""
        stream_df = stream_parquet(self.spark, self.path, self.schema, files_per_batch)
        if history_path := self.history():
            stream_df = stream_df.union(
                stream_parquet(self.spark, history_path, self.schema, files_per_batch)
            )
        return stream_df

    def files_per_day(self) -> Counter[str]:
        """Count the active data files for each day, excluding the adopted table."""
        paths = self.read(adopted=False).inputFiles()
        return Counter(
            path.rpartition(f"/{_DATE_COLUMN}=")[2].partition("/")[0] for path in paths
        )

    def compact(self, rows_per_file: int = 5_000_000) -> list[str]:
        """Compact the days that have more files than their row count requires, and return them.

        Rows are unchanged, and the new files become visible only after all of them are written.
        The adopted table is not compacted.
        """
        max_append = self.last_settled_append()
        version = self._compactions.last_number()
        compactions = self._compactions.read(version)
        file_counts = self.files_per_day()

        def read_settled_rows(days: Collection[str]) -> DataFrame:
            df = self._scan(
                [folder for day in days for folder in self._folders(day, compactions)]
            )
            append_number = F.regexp_extract(
                F.input_file_name(),
                rf"/{_DATE_COLUMN}=[^/]+/{_APPEND_COLUMN}=(\d+)/",
                1,
            )
            settled_df = df.filter(
                F.zeroifnull(append_number.try_cast("long")) <= max_append
            )
            return settled_df.withColumn(_DATE_COLUMN, utc_date(self.time_column))

        row_counts = count_rows_by_date(
            read_settled_rows([day for day in file_counts if file_counts[day] > 1]),
            _DATE_COLUMN,
        )
        target_file_counts = {
            day: ceil(row_count / rows_per_file)
            for day, row_count in row_counts.items()
        }
        target_file_counts = {
            day: count
            for day, count in target_file_counts.items()
            if count < file_counts[day]
        }
        if target_file_counts:
            file_count_map = F.map_from_arrays(
                F.lit([*map(day_number, target_file_counts)]),
                F.lit([*target_file_counts.values()]),
            )
            file_number = F.pmod(
                F.xxhash64(*self._plain_columns()),
                file_count_map[F.unix_date(_DATE_COLUMN)],
            )
            compaction_id = uuid.uuid4().hex
            output_path = f"{self.path}/_compacted/{compaction_id}"
            write_parquet(
                read_settled_rows(target_file_counts),
                output_path,
                [_DATE_COLUMN],
                self.sort_by,
                file_number=file_number,
            )
            self._compactions.add(
                compactions
                | dict.fromkeys(target_file_counts, (compaction_id, max_append)),
                after=version,
            )
        return sorted(target_file_counts)

    def _plain_columns(self) -> list[str]:
        return [
            column.name
            for column in self.schema
            if isinstance(column.dataType, AtomicType)
        ]

    def _days(self, day_filter: Callable[[str], bool], adopted: bool) -> DataFrame:
        compactions = self._compactions.read()
        days = filter(day_filter, self._stored_days(compactions))
        df = self._scan(
            [folder for day in days for folder in self._folders(day, compactions)]
        )
        if adopted and (history_path := self.history()):
            history_df = self.spark.read.schema(self.schema).parquet(history_path)
            df = df.union(conform_to_schema(history_df, self.schema))
        return df

    def _stored_days(self, compactions: dict) -> list[str]:
        return sorted(
            {*files.list_partition_values(self.spark, self.path), *compactions}
        )

    def _folders(self, day: str, compactions: dict) -> list[str]:
        if day not in compactions:
            return [f"{self.path}/{_DATE_COLUMN}={day}"]
        compaction_id, max_append = compactions[day]
        return [
            f"{self.path}/_compacted/{compaction_id}/{_DATE_COLUMN}={day}",
            *self._after(day, max_append),
        ]

    def _after(self, day: str, number: int) -> list[str]:
        partition_path = f"{self.path}/{_DATE_COLUMN}={day}"
        append_numbers = map(
            int, files.list_partition_values(self.spark, partition_path)
        )
        return [
            f"{partition_path}/{_APPEND_COLUMN}={n}"
            for n in append_numbers
            if n > number
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )
