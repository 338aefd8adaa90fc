"""Schemas of the tables that the jobs read and write.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def required(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    """Build nullable fields."""
    return [StructField(name, data_type) for name, data_type in columns.items()]


# Columns of the time-series table, in table order: the snapshot timestamp, followed by the
# feed's fields with lowercased names.
QUOTE = StructType(
    required(timestamp=TIMESTAMP, id=TEXT, rank=INT, symbol=TEXT, name=TEXT)
    + optional(
        supply=DOUBLE,
        maxsupply=DOUBLE,
        marketcapusd=DOUBLE,
        volumeusd24hr=DOUBLE,
        priceusd=DOUBLE,
        changepercent24hr=DOUBLE,
        vwap24hr=DOUBLE,
        explorer=TEXT,
    )
)
STORED_QUOTE = StructType(required(index=LONG) + QUOTE.fields)

QUOTE_COLUMNS = tuple(QUOTE.names)
QUOTE_TYPES = {field.name: field.dataType for field in QUOTE}
QUOTE_KEY = ("timestamp", "id")
MEASURES = tuple(field.name for field in QUOTE if field.dataType == DOUBLE)
FEED_FIELDS = tuple(name for name in QUOTE_COLUMNS if name != "timestamp")

REQUEST = StructType(
    required(request_id=TEXT, scheduled_at=TIMESTAMP, kind=TEXT, url=TEXT)
)

RESPONSE = StructType(
    required(request_id=TEXT, fetched_at=TIMESTAMP, landed_at=TIMESTAMP)
    + optional(status=INT, body=TEXT)
)

STAGED_RECORD = StructType(
    required(record_id=LONG, batch_id=LONG)
    + optional(**dict.fromkeys(QUOTE_COLUMNS, TEXT))
)

COLUMN_BATCH = StructType(
    required(call_id=LONG)
    + optional(**{field.name: ArrayType(field.dataType) for field in QUOTE})
)

LOOKUP = StructType(
    required(lookup_id=LONG)
    + optional(
        id=TEXT, from_ts=TIMESTAMP, to_ts=TIMESTAMP, order_by=TEXT, nr_to_return=INT
    )
)

# When a whole response is quarantined, ``pos`` is null and ``raw`` is its body; otherwise ``raw`` is the record's JSON.
QUARANTINED = StructType(
    required(request_id=TEXT)
    + optional(pos=INT)
    + required(fetched_at=TIMESTAMP, reason=TEXT)
    + optional(id=TEXT, raw=TEXT)
)
