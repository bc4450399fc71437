"""Declared layouts and warehouse schemas."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RecordLayout:
    """Where the used fields of a delimited record sit (0-based positions).

    A record is well formed when it has more than ``max(positions)`` fields and every
    amount field is a number.
    """

    id_position: int = 0
    amount_positions: tuple[int, int] = (5, 6)
    status_position: int = 7

    @property
    def positions(self) -> tuple[int, ...]:
        return (self.id_position, *self.amount_positions, self.status_position)

    @property
    def min_fields(self) -> int:
        return max(self.positions) + 1


# Loan export layout: id, funded amount, loan amount and status at fields 0, 5, 6, 7.
LOAN_LAYOUT = RecordLayout()

# The layout of older exports: one field fewer before the amounts.
OLDER_LOAN_LAYOUT = RecordLayout(amount_positions=(4, 5), status_position=6)

# Further fields of that layout, by position.
PLACE_FIELDS = {"country_code": 13, "sector_name": 11}
POSTED_TIME_FIELD = 18
# What a loan's page says from the start: nothing about its funding, status or pay-out.
POSTED_FIELDS = {
    "language": 2, "activity": 10, "sector": 11, "country": 13, "currency": 16, "partner": 17,
    "posted_time": POSTED_TIME_FIELD, "term": 20, "genders": 22, "interval": 23, "model": 24,
}

# Warehouse schemas, as {column: type}.
LOAN_TABLE_SCHEMA = {
    "loan_id": "STRING",
    "funded_amount": "DOUBLE",
    "loan_amount": "DOUBLE",
    "status": "STRING",
}
LENDER_COUNT_TABLE_SCHEMA = {
    "loan_id": "STRING",
    "total_lenders": "BIGINT",
}

# Warehouse type names and the Spark types that hold them.  FLOAT and INTEGER are
# 64-bit in the warehouse, so they map to DOUBLE and BIGINT, not Spark's 32-bit types.
WAREHOUSE_TYPES = {
    "STRING": "string",
    "FLOAT": "double",
    "FLOAT64": "double",
    "DOUBLE": "double",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}


def spark_type(type_name: str) -> str:
    return WAREHOUSE_TYPES.get(type_name.upper(), type_name)
