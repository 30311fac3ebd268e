"""What the click model knows about an event."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.clock import hour_of_day
from adtally.functions.measures import is_click, is_impression
from adtally.functions.numbers import integer_divide
from adtally.operators.ordering import number_rows, running_sum

CATEGORY_COLUMNS = ("content_type", "device_type", "geo_region")
NUMERIC_COLUMNS = ("bid_price", "hour_of_day")
SLOT_COLUMNS = ("content_slot", "device_slot", "region_slot")

# Events that agree in these columns, with prices rounded up to the next of some quantiles, are one
# weighted example: a cell.
CELL_COLUMNS = (*CATEGORY_COLUMNS, *NUMERIC_COLUMNS)

PRICE_BINS = 64


def build_examples(events: DataFrame) -> DataFrame:
    """Events of every type with their ``label`` (1 for a click) and their numeric features."""
    return events.withColumns(
        {
            "label": is_click().cast("int"),
            "bid_price": F.col("bid_price").cast("double"),
            "hour_of_day": hour_of_day("event_time"),
        }
    )


def price_borders(
    rows: DataFrame, weight: str | None = None, bins: int = PRICE_BINS
) -> list[float]:
    """The highest prices of up to ``bins`` ranges that hold about equally many ``rows``.

    Of n rows in order of price, border k is the price of row ceil(k * n / bins). Every row counts
    and only the borders are collected, so equal data always give the same model.
    """
    counts = rows.groupBy(F.col("bid_price").cast("double").alias("price")).agg(
        F.sum(weight or F.lit(1)).alias("rows")
    )

    def ranges_filled(reached: Column) -> Column:
        return integer_divide(reached * bins, F.col("total"))

    ends = running_sum(counts, ["price"], "rows").filter(
        ranges_filled(F.col("reached"))
        > ranges_filled(F.col("reached") - F.col("rows"))
    )
    return sorted(row.price for row in ends.select("price").collect()) or [0.0]


def bucketize_price(
    borders: Sequence[float], values: Sequence[float] | None = None
) -> Column:
    """The one of ``values``, by default the border, for the range that ``bid_price`` lies in."""

    def search(low: int, high: int) -> str:
        if low == high:
            return f"{(values or borders)[low]!r}D"
        middle = (low + high) // 2
        halves = f"{search(low, middle)}, {search(middle + 1, high)}"
        return f"if(bid_price <= {borders[middle]!r}D, {halves})"

    return F.expr(search(0, len(borders) - 1))


def count_cells(
    events: DataFrame, borders: Sequence[float], *keys: Column | str
) -> DataFrame:
    """Events counted by ``keys``, label and cell. More events make cells heavier, not more."""
    rounded = build_examples(events).withColumn("bid_price", bucketize_price(borders))
    return rounded.groupBy(*keys, "label", *CELL_COLUMNS).agg(
        F.count("*").alias("events"),
        F.count_if(is_impression()).alias("impressions"),
        F.max("created_at").alias("newest"),
    )


def merge_cells(cells: DataFrame, borders: Sequence[float]) -> DataFrame:
    """Counts of :func:`count_cells` added up over whatever other keys they were counted by."""
    rounded = cells.withColumn("bid_price", bucketize_price(borders))
    return rounded.groupBy("label", *CELL_COLUMNS).agg(
        F.sum("events").alias("events"),
        F.sum("impressions").alias("impressions"),
        F.max("newest").alias("newest"),
    )


def unpivot_categories(rows: DataFrame, *keep: str) -> DataFrame:
    """Three rows for each of ``rows``: a ``source_column`` and its ``category``."""
    return rows.unpivot(list(keep), list(CATEGORY_COLUMNS), "source_column", "category")


def feature_layout(rows: DataFrame) -> DataFrame:
    """The slot and name of every feature, such as ``content_type=ctv`` or ``bid_price``.

    Slots count from 0: one for each category found in ``rows``, column by column and in code point
    order, then the numeric features. It is a table because two of the columns are free text.
    """
    numeric = rows.sparkSession.range(1).select(
        F.explode(F.lit(list(NUMERIC_COLUMNS))).alias("source_column")
    )
    group = F.array_position(
        F.lit([*CATEGORY_COLUMNS, *NUMERIC_COLUMNS]), F.col("source_column")
    )
    features = (
        unpivot_categories(rows)
        .distinct()
        .unionByName(numeric, allowMissingColumns=True)
    )
    return number_rows(
        features.withColumn("group", group), ["group", "category"]
    ).select(
        (F.col("position") - 1).cast("int").alias("slot"),
        F.concat_ws("=", "source_column", "category").alias("feature"),
        "source_column",
        "category",
    )


def with_slots(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Add the three slots that are 1 for each row; null for a category that ``layout`` lacks."""
    for column, slot in zip(CATEGORY_COLUMNS, SLOT_COLUMNS):
        known = layout.filter(F.col("source_column") == column).select(
            "category", "slot"
        )
        rows = rows.join(known.toDF(column, slot), column, "left")
    return rows


def one_hot_slots(events: DataFrame, layout: DataFrame) -> DataFrame:
    """Each event's label, numeric features and slots."""
    feature_count = F.lit(layout.count()).alias("feature_count")
    rows = with_slots(build_examples(events), layout)
    return rows.select(
        "event_id", "label", *SLOT_COLUMNS, *NUMERIC_COLUMNS, feature_count
    )


def feature_vector(width: int, borders: Sequence[float]) -> Column:
    """The sparse vector of a row with slots, in a layout of ``width`` features.

    No function makes a sparse vector from columns, but the JSON reader takes its stored form. The
    one-hot features are declared binary, or MLlib would overlook those missing from its sample.
    """
    price_bin = bucketize_price(borders, range(len(borders)))
    stored = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        F.array(*SLOT_COLUMNS, F.lit(width - 2), F.lit(width - 1)).alias("indices"),
        F.array(*[F.lit(1.0)] * len(SLOT_COLUMNS), price_bin, "hour_of_day").alias(
            "values"
        ),
    )
    parsed = F.from_json(
        F.to_json(F.struct(stored.alias("v"))), StructType().add("v", VectorUDT())
    )
    kinds = {
        "binary": [{"idx": slot} for slot in range(width - 2)],
        "numeric": [{"idx": width - 2}, {"idx": width - 1}],
    }
    return parsed["v"].alias(
        "features", metadata={"ml_attr": {"attrs": kinds, "num_attrs": width}}
    )
