"""Strict parsers that convert raw producer values to the event log's column types.

Each parser returns null for invalid input. Nothing is trimmed or inferred.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import PRICE

_LOCAL_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_OFFSET = r"(?:Z|[+-](?:0\d|1[0-5]):[0-5]\d)"
_UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Corrupt-record field that :func:`parse_json_fields` sets if a value cannot be read as a variant.
UNPARSED_FIELD = "_lost"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    with_offset = F.when(_matches(text, _LOCAL_TIME + _OFFSET), text)
    with_offset = with_offset.when(
        _matches(text, _LOCAL_TIME), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp_ltz")


def parse_price(price: Column) -> Column:
    """Cast a finite double via its shortest decimal form. It must round to less than a million."""
    return price.try_cast(PRICE)


def parse_uuid(text: Column) -> Column:
    """Validate a case-insensitive UUID in 8-4-4-4-12 format and normalize it to lowercase."""
    return F.when(_matches(text, _UUID), F.lower(text))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object, without materializing it.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    parsed as the first element of an array, followed by a sentinel holding the text's own hash.
    The sentinel is only read as the second element if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON)
    return text.rlike(r"\A\s*\{") & F.equal_null(F.get(elements, 1)["_seal"], sentinel)


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants; null unless ``text`` is a JSON object.

    Missing fields are null. Fields that cannot be read as a variant, such as an object with
    duplicate keys, are also null, but in that case :data:`UNPARSED_FIELD` is non-null.
    """
    schema = ", ".join(
        [*(f"{name} variant" for name in field_names), f"{UNPARSED_FIELD} string"]
    )
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": UNPARSED_FIELD})
    return F.when(is_json_object(text), parsed)


def json_string(variant_col: str) -> Column:
    """Extract a JSON string from a variant column. Only strings can be cast to binary."""
    return F.expr(f"CAST(try_cast({variant_col} AS BINARY) AS STRING)")


def json_number(variant_col: str) -> Column:
    """Extract a JSON number from a variant as a double. A plain cast would also accept ``"1"``."""
    is_number = ~F.schema_of_variant(variant_col).isin("STRING", "BOOLEAN")
    return F.when(is_number, F.col(variant_col).try_cast("double"))
