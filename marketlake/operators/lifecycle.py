"""Folding the on-chain order event log into current orders.

Events apply in chain order, seq = (block_number, log_index). The fold is
expressed as aggregations instead of a sequential replay:

* an order's creation is its first valid ``OrderCreated`` log by seq (one
  with a details row and an amount that fits decimal(36,18));
* every later column comes from "the last log of some kind after the
  creation". The last log of a kind overall comes after the creation
  exactly when any of that kind does, so the last log of each kind is
  aggregated per order *before* the creation is known, and compared with
  the creation afterwards.

Those per-order maxima are decomposable, so partial aggregation collapses
an order with millions of re-pricing logs to one row per map task before
the shuffle, and the final join is one row per order on both sides. The
result does not depend on row order or on repeated deliveries, which makes
the same expressions serve a full rebuild, an incremental merge and a
stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.codes import order_type_name
from marketlake.functions.decimals import scale_base_units
from marketlake.schemas import ORDER_COLUMNS

# Contract event name -> event type used in the audit trail and ledger.
EVENT_TYPES = {
    "OrderCreated": "CREATED",
    "OrderExecuted": "EXECUTED",
    "OrderCancelled": "CANCELLED",
    "OrderModified": "MODIFIED",
}

# Audit status change, fixed by event type: (old_status, new_status).
STATUS_CHANGE = {
    "CREATED": (None, "PENDING"),
    "EXECUTED": ("PENDING", "EXECUTED"),
    "CANCELLED": ("PENDING", "CANCELLED"),
    "MODIFIED": ("PENDING", "PENDING"),
}

ARG_FIELDS = ["user", "token_in", "token_out", "amount_in", "executor", "amount_out",
              "new_target_price", "new_min_amount_out"]
LOG_COLUMNS = ["event_type", "block_number", "log_index", "tx_hash", "block_time", "order_id", *ARG_FIELDS]

DETAILS_UNAVAILABLE = "details_unavailable"
AMOUNT_OUT_OF_RANGE = "amount_out_of_range"


def event_type_of(event: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_TYPES.items() for x in kv])
    return F.try_element_at(mapping, event)


def seq(prefix: str = "") -> Column:
    """Chain order of a log as one comparable value."""
    return F.struct(F.col(f"{prefix}block_number").alias("b"), F.col(f"{prefix}log_index").alias("i"))


def flatten_logs(logs: DataFrame) -> DataFrame:
    """Decoded logs of the four kinds with their args as columns; other
    event names are dropped. Repeated deliveries stay repeated."""
    return (logs.filter(F.col("event").isin(*EVENT_TYPES))
            .select(event_type_of(F.col("event")).alias("event_type"), "event", "block_number",
                    "log_index", "tx_hash", "block_time", F.col("args.order_id").alias("order_id"),
                    *[F.col(f"args.{f}").alias(f) for f in ARG_FIELDS]))


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Each (tx_hash, log_index) once. Copies of a log are identical rows,
    so a whole-row distinct (a hash aggregation) removes them."""
    return logs.distinct()


def read_order_logs(logs: DataFrame, from_block: int, to_block: int) -> DataFrame:
    """Logs of the four kinds in an inclusive block range, as
    (event_type, block_number, log_index, tx_hash, block_time, order_id,
    args...). The range predicate is pushed to the scan."""
    ranged = logs.filter(F.col("block_number").between(from_block, to_block))
    return flatten_logs(ranged).select(*LOG_COLUMNS)


def union_order_logs(created: DataFrame, executed: DataFrame, cancelled: DataFrame,
                     modified: DataFrame) -> DataFrame:
    """Four per-kind logs of different shapes as one tagged log."""
    parts = [df.withColumn("event_type", F.lit(kind)) for kind, df in
             (("CREATED", created), ("EXECUTED", executed), ("CANCELLED", cancelled), ("MODIFIED", modified))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c)
                        for c in LOG_COLUMNS])


# ---------------------------------------------------------------- details

def details_view(details: DataFrame) -> DataFrame:
    """Order details with amounts scaled, type named and time converted."""
    return details.select(
        "order_id",
        scale_base_units("target_price").alias("d_target_price"),
        scale_base_units("min_amount_out").alias("d_min_amount_out"),
        order_type_name(F.col("order_type")).alias("d_order_type"),
        F.col("is_long").alias("d_is_long"),
        F.col("self_executable").alias("d_self_executable"),
        F.timestamp_seconds("created_at").alias("d_created_at"),
        F.lit(True).alias("found"))


def enrich_created(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """Each distinct creation log with its order details (NULLs and
    ``found`` false when the lookup fails)."""
    created = distinct_logs(flat_logs.filter(F.col("event_type") == "CREATED")
                            .select("tx_hash", "log_index", "order_id", "block_number"))
    joined = created.join(details_view(details), "order_id", "left")
    return joined.select(
        "tx_hash", "log_index", "order_id", "block_number",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.col("d_target_price").alias("target_price"), F.col("d_min_amount_out").alias("min_amount_out"),
        F.col("d_order_type").alias("order_type"), F.col("d_is_long").alias("is_long"),
        F.col("d_self_executable").alias("self_executable"), F.col("d_created_at").alias("created_at"))


def reject_reason(found: Column, amount_in: Column) -> Column:
    """Why a creation log creates no order, or NULL."""
    return (F.when(~F.coalesce(found, F.lit(False)), F.lit(DETAILS_UNAVAILABLE))
            .when(scale_base_units(amount_in).isNull(), F.lit(AMOUNT_OUT_OF_RANGE)))


def creation_checks(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """Creation logs with ``reason`` (NULL when valid) and the details columns."""
    created = flat_logs.filter(F.col("event_type") == "CREATED")
    joined = created.join(details_view(details), "order_id", "left")
    return joined.withColumn("reason", reject_reason(F.col("found"), F.col("amount_in")))


def creations(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """Per order its creation: the first valid creation log by seq, with
    the converted details."""
    valid = creation_checks(flat_logs, details).filter(F.col("reason").isNull())
    value = F.struct("block_number", "log_index", "tx_hash", "block_time", "user", "token_in", "token_out",
                     scale_base_units("amount_in").alias("amount_in"), "d_target_price", "d_min_amount_out",
                     "d_order_type", "d_is_long", "d_self_executable", "d_created_at")
    first = valid.groupBy("order_id").agg(F.min_by(value, seq()).alias("c"))
    return first.select("order_id", "c.*")


def update_summary(flat_logs: DataFrame) -> DataFrame:
    """Per order the last executed, cancelled and modified log (by seq),
    over all its update logs. Decomposable: summaries of parts of the log
    merge with ``merge_update_summaries``."""
    updates = flat_logs.filter(F.col("event_type").isin("EXECUTED", "CANCELLED", "MODIFIED"))
    kind = F.col("event_type")
    return updates.groupBy("order_id").agg(*_summary_aggs(
        F.struct(seq().alias("seq"), "block_time", "executor", "amount_out", "tx_hash"),
        F.struct(seq().alias("seq"), "block_time"),
        F.struct(seq().alias("seq"), "block_time", "new_target_price", "new_min_amount_out"),
        F.when(kind == "EXECUTED", seq()), F.when(kind == "CANCELLED", seq()),
        F.when(kind == "MODIFIED", seq())))


def _summary_aggs(exec_value, cancel_value, mod_value, exec_order, cancel_order, mod_order):
    return [F.max_by(exec_value, exec_order).alias("last_exec"),
            F.max_by(cancel_value, cancel_order).alias("last_cancel"),
            F.max_by(mod_value, mod_order).alias("last_mod")]


def merge_update_summaries(summaries: DataFrame) -> DataFrame:
    """Several update summaries (stacked rows) merged into one per order."""
    return summaries.groupBy("order_id").agg(*_summary_aggs(
        F.col("last_exec"), F.col("last_cancel"), F.col("last_mod"),
        F.col("last_exec.seq"), F.col("last_cancel.seq"), F.col("last_mod.seq")))


def fold_orders(created: DataFrame, summary: DataFrame,
                apply: tuple[str, ...] = ("EXECUTED", "CANCELLED", "MODIFIED")) -> DataFrame:
    """Current orders from creations and update summaries.

    Only updates after the creation count. ``apply`` chooses which update
    kinds take effect, which gives the single-kind steps as well as the
    whole fold.
    """
    c_seq = seq()
    joined = created.join(summary, "order_id", "left")

    def after(name: str) -> Column:
        return F.coalesce(F.col(f"{name}.seq") > c_seq, F.lit(False))

    exe = after("last_exec") if "EXECUTED" in apply else F.lit(False)
    can = after("last_cancel") if "CANCELLED" in apply else F.lit(False)
    mod = after("last_mod") if "MODIFIED" in apply else F.lit(False)
    exec_wins = exe & (~can | (F.col("last_exec.seq") > F.col("last_cancel.seq")))
    status = (F.when(exec_wins, F.lit("EXECUTED")).when(can, F.lit("CANCELLED"))
              .otherwise(F.lit("PENDING")))
    cancel_after_mod = can & (~mod | (F.col("last_cancel.seq") > F.col("last_mod.seq")))
    updated_at = (F.when(cancel_after_mod, F.col("last_cancel.block_time"))
                  .when(mod, F.col("last_mod.block_time")).otherwise(F.col("block_time")))

    def exec_field(expr: Column) -> Column:
        return F.when(exe, expr)

    out = joined.select(
        F.col("order_id").alias("id"), F.col("user").alias("user_address"), "token_in", "token_out",
        "amount_in",
        F.when(mod, scale_base_units("last_mod.new_target_price")).otherwise(F.col("d_target_price"))
        .alias("target_price"),
        F.when(mod, scale_base_units("last_mod.new_min_amount_out")).otherwise(F.col("d_min_amount_out"))
        .alias("min_amount_out"),
        F.col("d_order_type").alias("order_type"), F.col("d_is_long").alias("is_long"), status.alias("status"),
        F.col("d_self_executable").alias("self_executable"), F.col("d_created_at").alias("created_at"),
        updated_at.alias("updated_at"), exec_field(F.col("last_exec.block_time")).alias("executed_at"),
        "tx_hash", "block_number", exec_field(F.col("last_exec.executor")).alias("executor_address"),
        exec_field(scale_base_units("last_exec.amount_out")).alias("amount_out"),
        exec_field(F.col("last_exec.tx_hash")).alias("execution_tx_hash"))
    return out.select(*ORDER_COLUMNS)


def materialize_orders(logs: DataFrame, details: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """The whole fold: one current row per existing order (19 columns).

    With ``orders``, the logs are applied on top of that prior table instead
    of folding from empty (see ``fold_onto``)."""
    flat = flatten_logs(logs)
    if orders is not None:
        return fold_onto(orders, flat, details)
    return fold_orders(creations(flat, details), update_summary(flat))


def fold_onto(prior: DataFrame, flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """New logs applied on top of a prior orders table, as a processor that
    handles them after the rows were written does: for an order already in
    the table, the last new execution or cancellation sets the status, the
    last new execution the execution fields, the last new modification the
    prices, and the last new modification or cancellation ``updated_at``,
    whatever the prior row holds; a repeated creation changes nothing. Orders
    created by the new logs are folded as ``fold_orders`` does. Logs of ids
    that exist nowhere change nothing."""
    summary = update_summary(flat_logs)
    known = prior.select(F.col("id").alias("order_id"))
    fresh = fold_orders(creations(flat_logs, details).join(known, "order_id", "left_anti"), summary)
    joined = prior.join(summary, prior["id"] == summary["order_id"], "left")
    exe, can, mod = (F.col(f"{n}.seq").isNotNull() for n in ("last_exec", "last_cancel", "last_mod"))
    exec_wins = exe & (~can | (F.col("last_exec.seq") > F.col("last_cancel.seq")))
    cancel_last = can & (~mod | (F.col("last_cancel.seq") > F.col("last_mod.seq")))

    def new_or_old(flag: Column, value: Column, name: str) -> Column:
        return F.when(flag, value).otherwise(F.col(name)).alias(name)

    updated = joined.select(
        "id", "user_address", "token_in", "token_out", "amount_in",
        new_or_old(mod, scale_base_units("last_mod.new_target_price"), "target_price"),
        new_or_old(mod, scale_base_units("last_mod.new_min_amount_out"), "min_amount_out"),
        "order_type", "is_long",
        F.when(exec_wins, F.lit("EXECUTED")).when(can, F.lit("CANCELLED")).otherwise(F.col("status")).alias("status"),
        "self_executable", "created_at",
        F.when(cancel_last, F.col("last_cancel.block_time")).when(mod, F.col("last_mod.block_time"))
        .otherwise(F.col("updated_at")).alias("updated_at"),
        new_or_old(exe, F.col("last_exec.block_time"), "executed_at"), "tx_hash", "block_number",
        new_or_old(exe, F.col("last_exec.executor"), "executor_address"),
        new_or_old(exe, scale_base_units("last_exec.amount_out"), "amount_out"),
        new_or_old(exe, F.col("last_exec.tx_hash"), "execution_tx_hash"))
    return updated.select(*ORDER_COLUMNS).unionByName(fresh)


def expire_orders(orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """PENDING orders created strictly before ``as_of - days`` become EXPIRED
    with ``updated_at = as_of``; nothing else changes and no audit row is
    written."""
    cutoff = as_of - dt.timedelta(days=days)
    expired = (F.col("status") == "PENDING") & (F.col("created_at") < F.lit(cutoff))
    return orders.withColumns({
        "status": F.when(expired, F.lit("EXPIRED")).otherwise(F.col("status")),
        "updated_at": F.when(expired, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")),
    })


# ---------------------------------------------------------------- audit and ledger

def _event_json() -> Column:
    return F.to_json(F.struct("event", "block_number", "log_index", "tx_hash", "order_id", *ARG_FIELDS))


def audit_rows(checked_logs: DataFrame) -> DataFrame:
    """Audit rows of logs that carry ``reason`` (NULL unless a rejected
    creation): status change fixed by kind, raw event as JSON."""
    kept = checked_logs.filter(F.col("reason").isNull())
    old = F.create_map(*[F.lit(x) for k, (o, _) in STATUS_CHANGE.items() for x in (k, o)])
    new = F.create_map(*[F.lit(x) for k, (_, n) in STATUS_CHANGE.items() for x in (k, n)])
    return kept.select(
        "order_id", "event_type", F.try_element_at(old, F.col("event_type")).alias("old_status"),
        F.try_element_at(new, F.col("event_type")).alias("new_status"), "tx_hash", "block_number",
        "log_index", F.col("block_time").alias("timestamp"), _event_json().alias("event_data"))


def checked_logs(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """Each distinct log with ``reason``: why a creation is rejected, else
    NULL. Only creation logs are joined to the details."""
    logs = distinct_logs(flat_logs)
    created = creation_checks(logs.filter(F.col("event_type") == "CREATED"), details).select(
        *logs.columns, "reason")
    others = logs.filter(F.col("event_type") != "CREATED").withColumn("reason", F.lit(None).cast("string"))
    return created.unionByName(others)


def order_audit_trail(flat_logs: DataFrame, details: DataFrame) -> DataFrame:
    """One audit row per distinct handled log (rejected creations left out)."""
    return audit_rows(checked_logs(flat_logs, details))


def ledger_rows(checked: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Ledger rows of checked logs, stamped with ``processed_at``."""
    return checked.select("tx_hash", "log_index", "event_type",
                          F.lit(processed_at).cast("timestamp").alias("processed_at"),
                          "block_number", F.col("reason").alias("reject_reason"))


def unprocessed(logs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Logs whose (tx_hash, log_index) the ledger does not hold."""
    return logs.join(ledger.select("tx_hash", "log_index"), ["tx_hash", "log_index"], "left_anti")


def ledger_additions(flat_logs: DataFrame, details: DataFrame, ledger: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """One ledger row per distinct log that ``ledger`` lacks, rejects included."""
    return ledger_rows(checked_logs(unprocessed(distinct_logs(flat_logs), ledger), details), as_of)


def event_ledger(flat_logs: DataFrame, details: DataFrame, ledger: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """The prior ledger plus its additions."""
    new = ledger_additions(flat_logs, details, ledger, as_of)
    return ledger.select(*new.columns).unionByName(new)


def sequence_events(flat_logs: DataFrame) -> DataFrame:
    """Each distinct log numbered within its order by chain order, from 1."""
    from marketlake.operators.ranking import rank_within
    logs = distinct_logs(flat_logs.select("tx_hash", "log_index", "order_id", "block_number", "event"))
    return rank_within(logs, ["order_id"], ["block_number", "log_index"], name="seq").select(
        "tx_hash", "log_index", "order_id", "block_number", "event", "seq")
