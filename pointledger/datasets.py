"""Source headers and staging schemas for the loyalty and purchases datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """Definition of a dataset column.

    `header` is its name in files and `column` its name in tables. `kind` is the expected source
    type (date, number or text); `stored_type` and `max_length` are the staging constraints.
    """

    header: str
    column: str
    kind: str
    stored_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Dataset:
    """Definition of a dataset. `amount` is its only numeric field."""

    name: str
    sheet_name: str
    table: str
    fields: tuple[Field, ...]
    amount: Field
    drops_copies: bool

    @property
    def header(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def staging_schema(self) -> StructType:
        return StructType([StructField(f.column, f.stored_type) for f in self.fields])


# Source column names from the app, with the types and max lengths of the staging tables.
EVENT_TIME = Field("date", "event_time", "date", TimestampNTZType())
USER_ID = Field("userId", "user_id", "text", StringType(), max_length=20)
COUNTRY = Field("country", "country", "text", StringType(), max_length=2)
POINTS = Field("total_lp_earned", "total_lp_earned", "number", LongType())
REVENUE = Field("revenue", "revenue", "text", DecimalType(10, 2))
TRANSACTION_ID = Field(
    "transaction_id", "transaction_id", "text", StringType(), max_length=36
)

ALL_FIELDS = (EVENT_TIME, USER_ID, COUNTRY, POINTS, REVENUE, TRANSACTION_ID)
COLUMN_TO_HEADER = {field.column: field.header for field in ALL_FIELDS}

LOYALTY = Dataset(
    name="loyalty",
    sheet_name="Loyalty Earned Hourly",
    table="loyalty_earned_hourly",
    fields=(EVENT_TIME, USER_ID, COUNTRY, POINTS),
    amount=POINTS,
    drops_copies=False,
)
PURCHASES = Dataset(
    name="purchases",
    sheet_name="Purchases",
    table="purchases",
    fields=(EVENT_TIME, USER_ID, REVENUE, TRANSACTION_ID),
    amount=REVENUE,
    drops_copies=True,
)

# Ordered by routing priority: a sheet with the columns of both is routed to the first.
DATASETS = (LOYALTY, PURCHASES)
