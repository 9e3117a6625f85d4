"""Order type codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order type code -> name, as the order contract numbers them.
ORDER_TYPE_NAMES = {0: "LIMIT", 1: "STOP_LOSS", 2: "MARKET", 3: "CONDITIONAL"}
UNKNOWN_TYPE = "UNKNOWN"


def order_type_name(code: Column) -> Column:
    """Type code -> name; any other code, or NULL, is 'UNKNOWN'."""
    mapping = F.create_map(*[F.lit(x) for kv in ORDER_TYPE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code.cast("int")), F.lit(UNKNOWN_TYPE))


def public_type_name(name: Column) -> Column:
    """The public spelling of a type name: STOP_LOSS is shown as STOP."""
    return F.when(name == "STOP_LOSS", F.lit("STOP")).otherwise(name)
