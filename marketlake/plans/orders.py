"""Order reports over a data root of decoded contract logs and lookups.

The current orders table and the audit trail are derived from the whole
log (``lifecycle.materialize_orders``), so every report reflects every
event, in chain order, each (tx_hash, log_index) once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.codes import order_type_name, public_type_name
from marketlake.functions.decimals import scale_base_units
from marketlake.functions.export import export_orders as render_orders
from marketlake.operators import histories
from marketlake.operators import lifecycle as lc
from marketlake.operators import orders as ops
from marketlake.schemas import PROCESSED_EVENTS
from marketlake.session import work_dir
from marketlake.tables import read_table

UTC = dt.timezone.utc
REPORT_AS_OF = dt.datetime(2026, 3, 4, tzinfo=UTC)
STATISTICS_AS_OF = dt.datetime(2026, 3, 3, tzinfo=UTC)
EXPIRY_AS_OF = dt.datetime(2026, 3, 10, tzinfo=UTC)


def flat_logs(spark: SparkSession, root: str) -> DataFrame:
    return lc.flatten_logs(read_table(spark, root, "order_logs"))


def details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_details")


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current orders table folded from the whole log."""
    return lc.materialize_orders(read_table(spark, root, "order_logs"), details(spark, root))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return lc.order_audit_trail(flat_logs(spark, root), details(spark, root))


def daily_order_status(spark: SparkSession, root: str) -> DataFrame:
    """How many orders stood in each status at the end of every day."""
    return histories.daily_order_status(flat_logs(spark, root), details(spark, root))


def order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose event history is impossible or suspicious."""
    return histories.order_anomalies(flat_logs(spark, root))


# ---------------------------------------------------------------- logs

def read_order_logs(spark: SparkSession, root: str, from_block: int = 48_100_000,
                    to_block: int = 48_150_000) -> DataFrame:
    """Logs of the four kinds in an inclusive block range."""
    return lc.read_order_logs(read_table(spark, root, "order_logs"), from_block, to_block)


def unprocessed_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logs the event ledger has not recorded yet."""
    logs = lc.distinct_logs(flat_logs(spark, root).select(
        "tx_hash", "log_index", "event", "block_number", "block_time", "order_id"))
    return lc.unprocessed(logs, read_table(spark, root, "processed_events"))


def sequence_events(spark: SparkSession, root: str) -> DataFrame:
    """Each order's distinct logs numbered in chain order."""
    return lc.sequence_events(flat_logs(spark, root))


def enrich_created(spark: SparkSession, root: str) -> DataFrame:
    """Creation logs with their order details and a found flag."""
    return lc.enrich_created(flat_logs(spark, root), details(spark, root))


def scale_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of every distinct log with one, in token units (exact)."""
    amounts = ["amount_in", "amount_out", "new_target_price", "new_min_amount_out"]
    logs = lc.distinct_logs(flat_logs(spark, root).select("tx_hash", "log_index", *amounts))
    present = logs.filter(F.coalesce(*[F.col(a) for a in amounts]).isNotNull())
    return present.select("tx_hash", "log_index", *[scale_base_units(a).alias(a) for a in amounts])


def normalize_order_types(spark: SparkSession, root: str) -> DataFrame:
    """Order type code, name and public name of every order's details."""
    d = details(spark, root)
    name = order_type_name(F.col("order_type"))
    return d.select("order_id", "order_type", name.alias("type_name"), public_type_name(name).alias("public_name"))


# ---------------------------------------------------------------- fold

def materialize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders folded from the whole log."""
    return current_orders(spark, root)


def _steps(spark: SparkSession, root: str, apply: tuple[str, ...]) -> DataFrame:
    flat = flat_logs(spark, root)
    return lc.fold_orders(lc.creations(flat, details(spark, root)), lc.update_summary(flat), apply)


def apply_created(spark: SparkSession, root: str) -> DataFrame:
    """New PENDING orders from creation logs only."""
    return _steps(spark, root, ())


def apply_executed(spark: SparkSession, root: str) -> DataFrame:
    """Created orders with their last execution applied."""
    return _steps(spark, root, ("EXECUTED",))


def apply_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Created orders with executions and then cancellations applied."""
    return _steps(spark, root, ("EXECUTED", "CANCELLED"))


def apply_modified(spark: SparkSession, root: str) -> DataFrame:
    """Created orders re-priced by their last modification."""
    return _steps(spark, root, ("MODIFIED",))


def order_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per distinct handled log."""
    return audit_trail(spark, root)


def event_ledger(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Write the ledger rows of every log not yet recorded to a part of their
    own, and return the prior ledger with it."""
    ledger = read_table(spark, root, "processed_events")
    part = work_dir(spark, "ledger-part")
    lc.ledger_additions(flat_logs(spark, root), details(spark, root), ledger, as_of).write.parquet(part)
    return ledger.unionByName(spark.read.schema(PROCESSED_EVENTS).parquet(part))


def enrich_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token symbols and decimals of every order's two tokens."""
    return ops.enrich_tokens(current_orders(spark, root), read_table(spark, root, "tokens"))


def expire_orders(spark: SparkSession, root: str, as_of: dt.datetime = EXPIRY_AS_OF) -> DataFrame:
    """Current orders with stale PENDING ones expired."""
    return lc.expire_orders(current_orders(spark, root), as_of)


# ---------------------------------------------------------------- queries

def order_by_id(spark: SparkSession, root: str, order_id: int = 0) -> DataFrame:
    """One order by id (id 0 is valid)."""
    return ops.order_by_id(current_orders(spark, root), order_id)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit history of every existing order, numbered, with totals."""
    return ops.order_history(audit_trail(spark, root), current_orders(spark, root))


def orders_page(spark: SparkSession, root: str, status: str = "executed", limit: int = 100,
                offset: int = 0) -> DataFrame:
    """One page of orders in a status, newest first."""
    return ops.orders_page(current_orders(spark, root), status, limit, offset)


def user_orders_page(spark: SparkSession, root: str, limit: int = 50, offset: int = 10) -> DataFrame:
    """One page of the orders of the busiest maker (the owner of order 3)."""
    orders = current_orders(spark, root)
    maker = orders.filter(F.col("id") == 3).select(F.max("user_address")).scalar()
    return ops.user_orders_page(orders, maker, None, limit, offset)


def pending_queue(spark: SparkSession, root: str) -> DataFrame:
    """All pending orders, oldest first."""
    return ops.pending_queue(current_orders(spark, root))


def latest_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest rows of the orders, audit, ledger and state tables."""
    return ops.latest_rows(current_orders(spark, root), audit_trail(spark, root),
                           read_table(spark, root, "processed_events"), read_table(spark, root, "system_state"), n)


def order_statistics(spark: SparkSession, root: str, as_of: dt.datetime = STATISTICS_AS_OF) -> DataFrame:
    """Per status totals and creations within the last 24 hours."""
    return ops.order_statistics(current_orders(spark, root), as_of)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per order status, order type and audit event type."""
    orders = current_orders(spark, root)
    parts = [ops.value_counts(orders, "status"), ops.value_counts(orders, "order_type"),
             ops.value_counts(audit_trail(spark, root), "event_type")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("column_name", F.col("row_count").desc())


def order_age_by_status(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Per status order count and mean age in hours."""
    return ops.order_age_by_status(current_orders(spark, root), as_of)


def daily_event_activity(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Audit events per day and type over the last week."""
    return ops.daily_event_activity(audit_trail(spark, root), as_of, 7)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the execution and direction columns of orders."""
    return ops.null_profile(current_orders(spark, root), ["executed_at", "is_long", "executor_address", "amount_out"])


def domain_audit(spark: SparkSession, root: str, as_of: dt.datetime = EXPIRY_AS_OF) -> DataFrame:
    """Out-of-domain statuses and STOP_LOSS rows after expiry."""
    return ops.domain_audit(lc.expire_orders(current_orders(spark, root), as_of))


def export_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order in the public 19-field text shape."""
    return render_orders(current_orders(spark, root))
