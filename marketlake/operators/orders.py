"""Order queries and order-table summaries: lookups, pages, queues, counts.

Pages and queues need a place number over a sorted set. A page near the
front is served from a bounded top-k (``orderBy().limit()``, planned as
``TakeOrderedAndProject``: each task keeps at most offset + limit rows); a
deep page or an unbounded queue uses the distributed numbering of
``ranking.rank_within``, so no single task ever sorts the whole set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import sized_side
from marketlake.operators.ranking import rank_within
from marketlake.schemas import ORDER_COLUMNS

LISTABLE_STATUSES = ("PENDING", "EXECUTED", "CANCELLED", "EXPIRED")
MAIN_STATUSES = ("PENDING", "EXECUTED", "CANCELLED")
DEFAULT_ALLOWED_STATUSES = ("PENDING", "EXECUTED", "CANCELLED", "FAILED")
MAX_PAGE = 1000
DEFAULT_PAGE = 100
# Pages ending within this many rows are served from a bounded top-k.
TOP_K_ROWS = 10_000



def newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").desc()]


def oldest_first() -> list[Column]:
    return [F.col("created_at").asc(), F.col("id").asc()]


def order_by_id(orders: DataFrame, order_id: int) -> DataFrame:
    """All columns of one order; empty when the id is unknown. Id 0 is valid."""
    if isinstance(order_id, bool) or not isinstance(order_id, int):
        raise ValueError(f"order id must be an integer, got {order_id!r}")
    return orders.filter(F.col("id") == F.lit(order_id))


def page_arguments(limit, offset) -> tuple[int, int]:
    """Clamp a page request: limit to 1-1000, offset to >= 0; a non-integer
    resets both to the defaults."""
    if not all(isinstance(v, int) and not isinstance(v, bool) for v in (limit, offset)):
        return DEFAULT_PAGE, 0
    return max(1, min(MAX_PAGE, limit)), max(0, offset)


def _check_status(status: str | None) -> str | None:
    if status is None:
        return None
    upper = str(status).strip().upper()
    if upper not in LISTABLE_STATUSES:
        raise ValueError(f"invalid status {status!r}; expected one of {LISTABLE_STATUSES}")
    return upper


def ranked(df: DataFrame, order: list[Column], upto: int | None = None) -> DataFrame:
    """``df`` with ``rank`` by ``order``; with ``upto``, only ranks <= upto."""
    if upto is not None and upto <= TOP_K_ROWS:
        top = df.orderBy(*order).limit(upto)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    out = rank_within(df, [], order)
    return out.filter(F.col("rank") <= upto) if upto is not None else out


def _page(orders: DataFrame, limit, offset) -> DataFrame:
    limit, offset = page_arguments(limit, offset)
    total = orders.select(F.count(F.lit(1))).scalar()
    page = ranked(orders, newest_first(), offset + limit).filter(F.col("rank") > offset)
    returned = F.greatest(F.least(F.lit(limit), total - F.lit(offset)), F.lit(0))
    return (page.withColumn("total", total)
            .withColumn("has_more", F.lit(offset) + returned < F.col("total"))
            .select(*ORDER_COLUMNS, F.col("rank").cast("int"), "total", "has_more")
            .orderBy("rank"))


def orders_page(orders: DataFrame, status: str | None = None, limit=DEFAULT_PAGE, offset=0) -> DataFrame:
    """One page of orders (optionally in one status, case-insensitive), newest
    first, with rank, the total count and whether more pages follow."""
    wanted = _check_status(status)
    chosen = orders if wanted is None else orders.filter(F.col("status") == wanted)
    return _page(chosen, limit, offset)


def user_orders_page(orders: DataFrame, user_address: str, status: str | None = None,
                     limit=DEFAULT_PAGE, offset=0) -> DataFrame:
    """``orders_page`` for one user address, matched exactly."""
    return orders_page(orders.filter(F.col("user_address") == F.lit(user_address)), status, limit, offset)


def pending_queue(orders: DataFrame) -> DataFrame:
    """Every PENDING order, oldest first, with its place; no limit."""
    pending = orders.filter(F.col("status") == "PENDING")
    return ranked(pending, oldest_first()).select(*ORDER_COLUMNS, "rank").orderBy("rank")


def order_history(audit: DataFrame, orders: DataFrame) -> DataFrame:
    """Audit rows of existing orders, oldest first within each order, with
    the place of the row and the number of rows of its order."""
    existing = audit.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    out = rank_within(existing, ["order_id"], ["block_number", "log_index"], name="position",
                      size_name="total")
    return out.select("order_id", "event_type", "old_status", "new_status", "tx_hash", "block_number",
                      "log_index", "timestamp", "position", "total")


def order_statistics(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per status the order count and the count created in the 24 hours up
    to ``as_of`` (no upper bound). The three main statuses always appear."""
    since = as_of - dt.timedelta(hours=24)
    counts = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("created_at") >= F.lit(since)).alias("last_24h"))
    seeds = orders.sparkSession.createDataFrame([(s,) for s in MAIN_STATUSES], "status string")
    return (seeds.join(counts, "status", "full")
            .select("status", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("last_24h", F.lit(0)).cast("bigint").alias("last_24h")))


def value_counts(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """Row count per value of ``column`` (NULL is its own group), largest first."""
    return (df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(label or column).alias("column_name"), "value", "row_count"))


def order_age_by_status(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per status the order count and mean age in hours at ``as_of``."""
    age_hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("created_at")) / F.lit(3.6e9)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"),
                                        F.avg(age_hours).cast("double").alias("avg_age_hours"))


def daily_event_activity(audit: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Audit rows per UTC day and event type since ``as_of - days``."""
    since = as_of - dt.timedelta(days=days)
    return (audit.filter(F.col("timestamp") >= F.lit(since))
            .groupBy(F.to_date("timestamp").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("day").desc(), F.col("events").desc()))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: total rows, non-null rows and null rows (one pass)."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), *[F.count(c).alias(f"nn_{c}") for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null"))
                               for c in columns]))
    return (agg.select("total", rows.alias("r"))
            .select("r.column_name", "total", "r.non_null", (F.col("total") - F.col("r.non_null")).alias("nulls")))


def domain_audit(orders: DataFrame, allowed: tuple[str, ...] = DEFAULT_ALLOWED_STATUSES) -> DataFrame:
    """Statuses outside ``allowed`` with their counts, and the number of
    orders still typed STOP_LOSS."""
    bad = (orders.filter(~F.coalesce(F.col("status").isin(*allowed), F.lit(False)))
           .groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
           .select(F.lit("bad_status").alias("check_name"), F.col("status").alias("value"), "orders"))
    stop = orders.agg(F.count_if(F.col("order_type") == "STOP_LOSS").alias("orders")).select(
        F.lit("stop_loss_rows").alias("check_name"), F.lit(None).cast("string").alias("value"), "orders")
    return bad.unionByName(stop)


def enrich_tokens(orders: DataFrame, tokens: DataFrame) -> DataFrame:
    """Token symbol and decimals of each order's input and output token, by
    lower-cased address; each value defaults on its own ('UNKNOWN', 18)."""
    book = sized_side(tokens.select(F.lower("address").alias("address"), "symbol", "decimals")
                      .dropDuplicates(["address"]))

    def side(prefix: str) -> DataFrame:
        return book.select(F.col("address").alias(f"{prefix}_addr"), F.col("symbol").alias(f"{prefix}_symbol"),
                           F.col("decimals").alias(f"{prefix}_decimals"))

    out = (orders.select("id", F.lower("token_in").alias("in_addr"), F.lower("token_out").alias("out_addr"))
           .join(side("in"), "in_addr", "left")
           .join(side("out"), "out_addr", "left"))
    return out.select("id",
                      F.coalesce("in_symbol", F.lit("UNKNOWN")).alias("token_in_symbol"),
                      F.coalesce("in_decimals", F.lit(18)).cast("int").alias("token_in_decimals"),
                      F.coalesce("out_symbol", F.lit("UNKNOWN")).alias("token_out_symbol"),
                      F.coalesce("out_decimals", F.lit(18)).cast("int").alias("token_out_decimals"))


def latest_rows(orders: DataFrame, audit: DataFrame, ledger: DataFrame, state: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` rows of the orders, audit, ledger and state tables."""
    def top(df: DataFrame, source: str, order: list[Column], ref: Column, row_time: str) -> DataFrame:
        picked = df.select(ref.alias("ref"), F.col(row_time).alias("row_time"), *df.columns)
        picked = picked.orderBy(*order).limit(n)
        return picked.select(F.lit(source).alias("source"),
                             F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                             "ref", "row_time")

    log_ref = F.concat_ws(":", F.col("tx_hash"), F.col("log_index").cast("string"))
    parts = [
        top(orders.select("id", "created_at"), "orders", newest_first(), F.col("id").cast("string"), "created_at"),
        top(audit.select("tx_hash", "log_index", "block_number", "timestamp"), "order_events",
            [F.col("block_number").desc(), F.col("log_index").desc()], log_ref, "timestamp"),
        top(ledger.select("tx_hash", "log_index", "processed_at"), "processed_events",
            [F.col("processed_at").desc(), F.col("tx_hash").desc(), F.col("log_index").desc()], log_ref,
            "processed_at"),
        top(state.select("component_name", "updated_at"), "system_state",
            [F.col("updated_at").desc_nulls_last(), F.col("component_name").asc()], F.col("component_name"),
            "updated_at"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
