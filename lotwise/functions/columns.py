"""Column expressions shared by the operators.

Everything here is built from ``pyspark.sql.functions``, so it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DoubleType, LongType, StringType, StructField, StructType,
)

from lotwise.config import EPOCH_END, EPOCH_MIN, LOCAL_OFFSET, LOCAL_OFFSET_SECONDS

# Fields of one camera event message.
EVENT_FIELDS_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("timestamp_unix", LongType()),
    StructField("license_plate", StringType()),
    StructField("location", StringType()),
    StructField("status_code", StringType()),
])

# Fields of one result message; numbers are read loosely and defaulted later.
RESULT_FIELDS_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("timestamp_unix", LongType()),
    StructField("license_plate", StringType()),
    StructField("location", StringType()),
    StructField("status", StringType()),
    StructField("action", StringType()),
    StructField("parked_duration_minutes", DoubleType()),
    StructField("parked_blocks", LongType()),
    StructField("total_cost", LongType()),
    StructField("event_type", StringType()),
])

# Strict JSON: no single quotes, no comments, no unquoted names.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_LOCAL_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


# Follows a message's text inside an array. Only a text that is one whole object leaves it in second and last place.
_END = '{"license_plate":"end"}'


def with_json_object(df: DataFrame, text: Column, schema: DataType, name: str) -> DataFrame:
    """Add ``name``: the text read as one strict JSON object, else null.

    Broken text, arrays, scalars, and objects with anything before or after them give null. A field of the
    wrong JSON type is null on its own. ``schema`` is a map, or a struct with a field ``license_plate``.

    The parse is the one element of an exploded array: the optimizer copies a plain column into
    every filter and column that uses it, and then each of them parses the text again.
    """
    two = F.from_json(F.concat(F.lit("["), text, F.lit(f",{_END}]")), ArrayType(schema), JSON_OPTIONS)
    last = F.get(name, F.lit(1))["license_plate"]
    return (df.select("*", F.explode(F.array(two)).alias(name))
            .withColumn(name, F.when((F.size(name) == 2) & (last == "end"), F.get(name, F.lit(0)))))


def event_time(timestamp_unix: Column, timestamp_text: Column) -> Column:
    """Instant of a camera event.

    Epoch seconds win when they fall in years 2000 to 2099; otherwise the
    zoneless ``yyyy-MM-dd HH:mm:ss`` text is read as local time at UTC+07:00.
    Anything else gives null.
    """
    from_epoch = F.when(
        (timestamp_unix >= F.lit(EPOCH_MIN)) & (timestamp_unix < F.lit(EPOCH_END)),
        F.timestamp_seconds(timestamp_unix),
    )
    from_text = F.try_to_timestamp(
        F.when(timestamp_text.rlike(_LOCAL_TEXT), F.concat(timestamp_text, F.lit(LOCAL_OFFSET))),
        F.lit("yyyy-MM-dd HH:mm:ssXXX"),
    )
    return F.coalesce(from_epoch, from_text)


def parse_result_timestamp(text: Column) -> Column:
    """ISO 8601 result time: with Z or an offset it is that instant; without a
    zone (or in ``yyyy-MM-dd HH:mm:ss`` form) it is local time at UTC+07:00."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit(LOCAL_OFFSET)))
    return F.when(text.rlike(_ISO_TEXT), F.try_to_timestamp(zoned))


def clean_plate(raw: Column) -> Column:
    """Repair a stringified plate such as ``('30B-55555',)``.

    The first quoted substring (single or double quotes, at least one
    character, no quote inside) wins; otherwise parentheses, quotes and
    commas are stripped from both ends.  White space is kept.
    """
    quoted = F.regexp_extract(raw, r"""(['"])([^'"]+)\1""", 2)
    stripped = F.regexp_replace(raw, r"""^[()'",]+|[()'",]+$""", "")
    return F.when(quoted != "", quoted).otherwise(stripped)


def plate_form(plate: Column) -> Column:
    """What spellings of one plate share: upper case, without hyphens, en dashes and trailing blanks."""
    return F.upper(F.rtrim(F.regexp_replace(plate, "[-–]", "")))


def local_date(ts: Column) -> Column:
    """Calendar date of an instant at the lot's UTC+07:00 offset."""
    local_seconds = F.unix_seconds(ts) + F.lit(LOCAL_OFFSET_SECONDS)
    return F.date_from_unix_date(F.floor(local_seconds / F.lit(86400)).cast("int"))


def local_clock(ts: Column) -> Column:
    """``HH:mm:ss`` wall-clock text of an instant at UTC+07:00."""
    of_day = F.pmod(F.unix_seconds(ts) + F.lit(LOCAL_OFFSET_SECONDS), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", (of_day / 3600).cast("int"), ((of_day % 3600) / 60).cast("int"), of_day % 60
    )


def ceil_blocks(seconds: Column, block_seconds: int) -> Column:
    """Started blocks for a duration in seconds, as INT."""
    return F.ceil(seconds / F.lit(float(block_seconds))).cast("int")


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant(value) -> Column:
    """A point in time as a timestamp column, read as UTC whatever the session time zone.

    Takes a column (returned as is), a datetime (naive ones are UTC) or
    ``yyyy-MM-dd HH:mm:ss`` text in UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((value - _EPOCH) // timedelta(microseconds=1)))
