"""Size checks that decide whether a lookup side may be broadcast.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is known to be small.  ``broadcast_if_small`` measures the side
with one aggregate (row count and bytes of its texts, arrays and maps) and hints
a broadcast only under the bound; above it the join stays a shuffle join that
adaptive execution can still convert or split for skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Upper bound for a broadcast lookup side: rows and estimated bytes.  A
# blacklist grows with the dumps (thousands of entries per unit of data), so
# the bound leaves room for millions of entries; above it the join shuffles.
DEFAULT_MAX_BROADCAST_ROWS = 8_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Fixed per-row allowance for non-string columns and row overhead.
ROW_OVERHEAD_BYTES = 32
# The same for each element of an array.
ELEMENT_BYTES = 16


def _payload(value: Column, kind: DataType) -> Column | None:
    """Bytes of a value beyond the fixed allowance; None for kinds that have none."""
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value).cast("long"), F.lit(0).cast("long"))
    if isinstance(kind, StructType):
        parts = [p for f in kind.fields if (p := _payload(value[f.name], f.dataType)) is not None]
        return sum(parts[1:], parts[0]) if parts else None
    if isinstance(kind, MapType):
        return _payload(F.map_entries(value), ArrayType(StructType().add("key", kind.keyType).add("value", kind.valueType)))
    if isinstance(kind, ArrayType):
        if _payload(F.lit(None), kind.elementType) is None:
            return F.coalesce(F.size(value), F.lit(0)).cast("long") * ELEMENT_BYTES
        add = lambda total, x: total + ELEMENT_BYTES + _payload(x, kind.elementType)
        return F.coalesce(F.aggregate(value, F.lit(0).cast("long"), add), F.lit(0).cast("long"))
    return None


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an estimate of its in-memory bytes."""
    sizes = [p for f in df.schema.fields if (p := _payload(df[f"`{f.name}`"], f.dataType)) is not None]
    row = df.agg(F.count(F.lit(1)), *[F.sum(size) for size in sizes]).first()
    return row[0], sum(size or 0 for size in row[1:]) + row[0] * ROW_OVERHEAD_BYTES


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged."""
    rows, size = measure(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
