"""Explicit schemas for all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
TIMESTAMP = TimestampType()
DATE = DateType()
PRICE = DecimalType(10, 4)
AMOUNT = DecimalType(20, 4)
CENTS = DecimalType(20, 2)


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns``, in order, into one schema.

    A repeated column name overrides the type but keeps its original position.
    """
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_EVENT_ID = _build_schema(event_id=TEXT)

_PRODUCER_SCHEMA = _build_schema(
    event_time=TIMESTAMP,
    event_type=TEXT,
    campaign_id=TEXT,
    advertiser_id=TEXT,
    publisher_id=TEXT,
    content_type=TEXT,
    device_id=TEXT,
    device_type=TEXT,
    bid_price=PRICE,
    geo_region=TEXT,
)

# Fields that a producer must send. event_id and created_at are populated at ingestion.
PRODUCER_FIELDS = tuple(_PRODUCER_SCHEMA.names)

EVENTS = _build_schema(_EVENT_ID, _PRODUCER_SCHEMA, created_at=TIMESTAMP)

# Event columns read by the daily and hourly rollups.
CAMPAIGN_FACTS = _build_schema(
    event_time=TIMESTAMP,
    event_type=TEXT,
    campaign_id=TEXT,
    content_type=TEXT,
    device_id=TEXT,
    bid_price=PRICE,
)

_SOURCE_METADATA = _build_schema(
    source=TEXT, source_partition=COUNT, source_offset=COUNT, received_at=TIMESTAMP
)

# Source position and arrival time. Together, these fields uniquely identify a record.
SOURCE_METADATA_FIELDS = tuple(_SOURCE_METADATA.names)

# The event log includes source metadata so a replayed batch can identify rows it already wrote.
LOGGED_EVENTS = _build_schema(EVENTS, _SOURCE_METADATA, id_supplied=BooleanType())

ID_INDEX = _build_schema(
    _build_schema(id_hash=COUNT),
    _EVENT_ID,
    _SOURCE_METADATA,
    looks_derived=BooleanType(),
)

PAYLOADS = _build_schema(
    _build_schema(payload_id=COUNT, received_at=TIMESTAMP),
    _EVENT_ID,
    _PRODUCER_SCHEMA,
    event_time=TEXT,
    bid_price=DoubleType(),
)

MESSAGES = _build_schema(
    kafka_offset=COUNT,
    kafka_partition=COUNT,
    published_at=TIMESTAMP,
    message_key=TEXT,
    message_value=TEXT,
)

MANUAL_REQUESTS = _build_schema(request_id=COUNT, received_at=TIMESTAMP, body=TEXT)

QUARANTINE = _build_schema(_SOURCE_METADATA, original=TEXT, faults=MapType(TEXT, TEXT))

CONSUMER_LOG = _build_schema(
    log_id=COUNT,
    kafka_offset=COUNT,
    kafka_partition=COUNT,
    event_id=TEXT,
    processed_at=TIMESTAMP,
    status=TEXT,
    error_message=TEXT,
)

INGESTION_LOG = _build_schema(CONSUMER_LOG, supplied_id=TEXT, received_at=TIMESTAMP)

DAILY = _build_schema(
    campaign_id=TEXT,
    event_date=DATE,
    impressions=COUNT,
    clicks=COUNT,
    ctr=AMOUNT,
    total_spend=AMOUNT,
    avg_bid_price=PRICE,
    unique_devices=COUNT,
    ctv_impressions=COUNT,
    updated_at=TIMESTAMP,
)

# Daily schema with the narrower numeric types that a reporting database may use.
NARROW_DAILY = _build_schema(
    DAILY,
    impressions=IntegerType(),
    clicks=IntegerType(),
    ctr=DecimalType(8, 4),
    total_spend=DecimalType(12, 4),
    unique_devices=IntegerType(),
    ctv_impressions=IntegerType(),
)

REJECTED_DAILY = _build_schema(DAILY, reasons=ArrayType(TEXT))

HOURLY = _build_schema(
    campaign_id=TEXT,
    event_hour=TIMESTAMP,
    impressions=COUNT,
    clicks=COUNT,
    spend=AMOUNT,
)

CLOSED_HOURS = _build_schema(
    _build_schema(campaign_id=TEXT, event_hour=TIMESTAMP, counted_events=COUNT), HOURLY
)

PUBLISHER_DAILY = _build_schema(
    campaign_id=TEXT,
    publisher_id=TEXT,
    event_date=DATE,
    impressions=COUNT,
    clicks=COUNT,
    ctr=AMOUNT,
    spend=AMOUNT,
)

ADVERTISER_DAILY = _build_schema(
    advertiser_id=TEXT,
    event_date=DATE,
    total_campaigns=COUNT,
    total_impressions=COUNT,
    total_clicks=COUNT,
    overall_ctr=AMOUNT,
    total_spend=AMOUNT,
)

DEVICE_SKETCHES = _build_schema(campaign_id=TEXT, event_date=DATE, devices=BinaryType())

REPORT_REQUESTS = _build_schema(
    request_id=COUNT,
    report=TEXT,
    campaign_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    content_type=TEXT,
    page_limit=IntegerType(),
    page_offset=IntegerType(),
)

PREDICTION_REQUESTS = _build_schema(
    request_id=COUNT,
    requested_at=TIMESTAMP,
    content_type=TEXT,
    device_type=TEXT,
    geo_region=TEXT,
    bid_price=DoubleType(),
    hour_of_day=IntegerType(),
)

PREDICTIONS = _build_schema(
    request_id=COUNT,
    status=TEXT,
    click_probability=DoubleType(),
    predicted_ctr=DoubleType(),
    model_version=TEXT,
)

# Event counts grouped by date, label and click model features.
CLICK_CELLS = _build_schema(
    event_date=DATE,
    label=IntegerType(),
    content_type=TEXT,
    device_type=TEXT,
    geo_region=TEXT,
    bid_price=DoubleType(),
    hour_of_day=IntegerType(),
    events=COUNT,
    impressions=COUNT,
    newest=TIMESTAMP,
)

FEATURE_LAYOUT = _build_schema(
    slot=IntegerType(), feature=TEXT, source_column=TEXT, category=TEXT
)
