"""Parsing landed exchange responses: kline bars and depth snapshots.

Each landing is one HTTP response body stored as text beside the symbol and
the receive time. Parsing is done with built-in JSON and array functions, so
it runs inside whole-stage code generation and scales with the partitions of
the landing table; no Python touches a row.

JSON numbers are read by their literal text. Spark's JSON reader renders a
bare number that lands in a string column through a double
(``0.00012459`` comes back as ``1.2459E-4``), which would invent exponent
notation and lose digits. ``quote_bare_numbers`` wraps every bare number
that is an array element or object value in quotes first, so each cell keeps
exactly the characters the exchange sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.decimals import parse_price, price_or_zero
from marketlake.operators.joins import sized_side
from marketlake.schemas import LEVELS, PRICE

# A JSON string, which stays as it is, or a number outside of one.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
# Marks where quotes belong; JSON text holds no raw control characters.
_MARK = "\u0001"
_INTEGER_TEXT = r"^-?[0-9]+$"

# Positions of a kline bar array.
OPEN_MS, OPEN, HIGH, LOW, CLOSE, VOLUME, CLOSE_MS, QUOTE_VOLUME, TRADES, TAKER_BASE, TAKER_QUOTE = range(11)
MIN_BAR_POSITIONS = 11
EXPONENT_AUDIT_POSITIONS = (VOLUME, QUOTE_VOLUME, TAKER_BASE, TAKER_QUOTE)


def quote_bare_numbers(text: Column) -> Column:
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def normalize_symbol(col: Column | str) -> Column:
    """Trimmed, upper-case symbol: case and surrounding space never split a symbol."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(_INTEGER_TEXT), F.lit(False))


def _only_document(kind: str, is_whole=lambda document: F.lit(True)) -> Column:
    """The payload as JSON of type ``kind``, or NULL if it is anything else. It is
    parsed as part of a larger object, since the parser would not mind text behind
    it. The filter around the parser keeps Spark from parsing a payload twice."""
    whole = F.concat(F.lit('{"documents": ['), quote_bare_numbers(F.col("payload")), F.lit('], "closed": true}'))
    parsed = F.from_json(whole, f"struct<documents: array<{kind}>, closed: boolean>")
    alone = F.filter(F.array(parsed), lambda p: p["closed"] & (F.size(p["documents"]) == 1) & is_whole(F.get(p["documents"], 0)))
    return F.get(F.get(alone, 0)["documents"], 0)


# ---------------------------------------------------------------- klines

def parsed_klines(landings: DataFrame) -> DataFrame:
    """Kline landings with their payload parsed into ``bars``. A job that reads
    its landings several times writes this once: the functions below take ``bars``
    from landings that have it, and parse the payload of others."""
    return landings.withColumn("bars", _only_document("array<array<string>>", lambda bars: F.forall(bars, lambda bar: bar.isNotNull())))


def _with_bars(landings: DataFrame) -> DataFrame:
    return landings if "bars" in landings.columns else parsed_klines(landings)


def kline_cells(landings: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per bar of every landing whose payload is an array of arrays.

    Columns: symbol (normalized), received_at, position, bar (array of the
    cells as text; a JSON number keeps its literal). Landings whose payload
    is not an array of arrays have ``bars`` NULL and give no row here.
    """
    parsed = _with_bars(landings).select(
        normalize_symbol("symbol").alias("symbol"), "received_at",
        *(["payload"] if keep_payload else []),
        "bars",
    )
    extra = ["payload"] if keep_payload else []
    return _explode_bars(parsed, ["symbol", "received_at", *extra])


def _explode_bars(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per bar of ``bars``. The outer explode (and a filter on its
    result) keeps Spark from inferring a filter on ``bars`` that would parse
    every payload a second time."""
    rows = parsed.select(*keep, F.posexplode_outer("bars").alias("position", "bar"))
    return rows.filter(F.col("position").isNotNull())


def _bar_problem(bar: Column) -> Column:
    """Why a bar is dropped ('short_row', 'bad_integer'), or NULL when it is kept."""
    ok_ints = (is_integer_text(F.get(bar, OPEN_MS)) & F.get(bar, OPEN_MS).try_cast("bigint").isNotNull()
               & is_integer_text(F.get(bar, CLOSE_MS)) & F.get(bar, CLOSE_MS).try_cast("bigint").isNotNull()
               & is_integer_text(F.get(bar, TRADES)) & F.get(bar, TRADES).try_cast("int").isNotNull())
    return (F.when(F.coalesce(F.size(bar), F.lit(-1)) < MIN_BAR_POSITIONS, F.lit("short_row"))
            .when(~ok_ints, F.lit("bad_integer")))


def _bar_columns(bar: Column) -> list[Column]:
    ts = F.get(bar, OPEN_MS).try_cast("bigint")
    return [
        ts.alias("timestamp"),
        F.timestamp_millis(ts).alias("open_time"),
        F.timestamp_millis(F.get(bar, CLOSE_MS).try_cast("bigint")).alias("close_time"),
        price_or_zero(F.get(bar, OPEN)).alias("open_price"),
        price_or_zero(F.get(bar, HIGH)).alias("high_price"),
        price_or_zero(F.get(bar, LOW)).alias("low_price"),
        price_or_zero(F.get(bar, CLOSE)).alias("close_price"),
        price_or_zero(F.get(bar, VOLUME)).alias("volume"),
        price_or_zero(F.get(bar, QUOTE_VOLUME)).alias("quote_volume"),
        F.get(bar, TRADES).try_cast("int").alias("trades"),
        price_or_zero(F.get(bar, TAKER_BASE)).alias("taker_buy_volume"),
        price_or_zero(F.get(bar, TAKER_QUOTE)).alias("taker_buy_quote_volume"),
    ]


def read_klines(landings: DataFrame) -> DataFrame:
    """Typed one-minute bar sightings of kline landings.

    One row per well-formed bar; repeated landings stay repeated. A bar with
    fewer than 11 positions, or whose open time, close time or trade count
    is not an integer, is dropped (see ``kline_rejects``). Decimal cells that
    do not parse become 0.
    """
    cells = kline_cells(landings)
    return (cells.filter(_bar_problem(F.col("bar")).isNull())
            .select("symbol", "received_at", "position", *_bar_columns(F.col("bar"))))


def ranked_kline_sightings(landings: DataFrame) -> DataFrame:
    """``read_klines`` plus ``payload_rank``: the rank of the landing's payload
    text, by bytes, among landings of the same symbol and receive time.

    The rank is the last tie-break between sightings of one minute. Payload texts
    are compared only where a symbol and receive time repeat, which their two
    columns tell; unless such texts differ, all ranks are 1.
    """
    keys = ["symbol", "received_at"]
    digest = F.sha2("payload", 256)
    landed = _with_bars(landings).select(normalize_symbol("symbol").alias("symbol"), "received_at", "payload", "bars")
    repeated = sized_side(landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*keys))
    by_text = F.dense_rank().over(Window.partitionBy(*keys).orderBy("payload"))
    later = sized_side(landed.join(repeated, keys, "left_semi").select(*keys, digest.alias("digest"), by_text.alias("place"))
                       .filter("place > 1").distinct())
    ranked = landed.withColumn("payload_rank", F.lit(1))
    if not later.isEmpty():
        ranked = (landed.withColumn("digest", digest).join(later, [*keys, "digest"], "left")
                  .select(*keys, "bars", F.coalesce("place", F.lit(1)).alias("payload_rank")))
    cells = _explode_bars(ranked, ["symbol", "received_at", "payload_rank"])
    return (cells.filter(_bar_problem(F.col("bar")).isNull())
            .select("symbol", "received_at", "position", "payload_rank", *_bar_columns(F.col("bar"))))


def kline_rejects(landings: DataFrame) -> DataFrame:
    """Landed bars that ``read_klines`` drops, with the reason.

    reason: 'short_row' (fewer than 11 positions), 'bad_integer' (open time,
    close time or trade count not an integer) or 'bad_payload' (the payload
    is not a JSON array of arrays; one row per landing, position NULL).
    """
    parsed = _with_bars(landings).select(
        normalize_symbol("symbol").alias("symbol"), "received_at", "bars", F.col("bars").isNull().alias("is_bad"))
    # The outer explode gives one row without position for a bad payload, and for an array without bars.
    rows = parsed.select("symbol", "received_at", "is_bad", F.posexplode_outer("bars").alias("position", "bar"))
    reason = F.when(F.col("is_bad"), F.lit("bad_payload")).when(F.col("position").isNotNull(), _bar_problem(F.col("bar")))
    return rows.select("symbol", "received_at", "position", reason.alias("reason")).filter(F.col("reason").isNotNull())


def kline_cell_text(landings: DataFrame, position: int) -> DataFrame:
    """The raw text of one bar position in every bar that has it.

    Columns: symbol, received_at, position (bar index), raw (the cell as sent;
    a JSON number as its literal, a JSON null as NULL).
    """
    cells = kline_cells(landings)
    return (cells.filter(F.size("bar") > position)
            .select("symbol", "received_at", "position", F.get("bar", position).alias("raw")))


# ---------------------------------------------------------------- depth

_BARE_UPDATE_ID = r'"lastUpdateId"\s*:\s*-?[0-9]+\s*[,}]'
_DEPTH_SCHEMA = "struct<lastUpdateId:string, bids:array<array<string>>, asks:array<array<string>>>"


def _valid_levels(side: Column) -> Column:
    return F.forall(side, lambda lv: F.coalesce(
        (F.size(lv) == 2) & parse_price(F.get(lv, 0)).isNotNull() & parse_price(F.get(lv, 1)).isNotNull(),
        F.lit(False)))


def _typed_levels(side: Column) -> Column:
    return F.transform(side, lambda lv: F.struct(
        parse_price(F.get(lv, 0)).alias("price"), parse_price(F.get(lv, 1)).alias("quantity"))).cast(LEVELS)


def parsed_depth(landings: DataFrame) -> DataFrame:
    """Depth landings with their payload parsed into ``doc`` and its ``keys``, and
    the ``reason`` why it is dropped, or NULL. As with ``parsed_klines``, a job
    that needs snapshots and rejects writes this once."""
    parsed = landings.withColumns({
        "keys": F.json_object_keys("payload"), "doc": _only_document(_DEPTH_SCHEMA), "has_id": F.col("payload").rlike(_BARE_UPDATE_ID)})
    return parsed.withColumn("reason", _depth_problem()).drop("has_id")


def _with_doc(landings: DataFrame) -> DataFrame:
    return landings if "doc" in landings.columns else parsed_depth(landings)


def _side(name: str) -> Column:
    present = F.array_contains(F.col("keys"), name)
    return F.when(present, F.col(f"doc.{name}")).otherwise(F.array().cast("array<array<string>>"))


def _depth_problem() -> Column:
    update_id = F.col("doc.lastUpdateId")
    sides_ok = F.coalesce(_valid_levels(_side("bids")) & _valid_levels(_side("asks")), F.lit(False))
    return (F.when(F.col("keys").isNull() | F.col("doc").isNull(), F.lit("bad_json"))
            .when(~F.col("has_id") | ~is_integer_text(update_id) | update_id.try_cast("bigint").isNull(), F.lit("no_update_id"))
            .when(~sides_ok, F.lit("bad_level")))


def depth_snapshots(landings: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Valid depth snapshots; ``keep_payload`` keeps the raw text for tie-breaks."""
    return _with_doc(landings).filter(F.col("reason").isNull()).select(
        normalize_symbol("symbol").alias("symbol"), F.col("received_at").alias("timestamp"),
        F.col("doc.lastUpdateId").try_cast("bigint").alias("last_update_id"),
        _typed_levels(_side("bids")).alias("bids"),
        _typed_levels(_side("asks")).alias("asks"),
        *(["payload"] if keep_payload else []))


def read_depth(landings: DataFrame) -> DataFrame:
    """Typed order-book snapshots of depth landings.

    A landing is kept only when its payload is a JSON object with an integer
    ``lastUpdateId`` and every level of both sides is a [price, quantity]
    pair of finite decimals that fit decimal(20,8). Level order is kept; an
    empty side gives an empty array. Repeated landings stay repeated.
    """
    return depth_snapshots(landings)


def depth_rejects(landings: DataFrame) -> DataFrame:
    """Depth landings that ``read_depth`` drops, with the first reason that
    applies: 'bad_json', 'no_update_id' or 'bad_level'."""
    return (_with_doc(landings).select(normalize_symbol("symbol").alias("symbol"), "received_at", "reason")
            .filter(F.col("reason").isNotNull()))


__all__ = [
    "PRICE", "read_klines", "kline_rejects", "read_depth", "depth_rejects", "kline_cells",
    "kline_cell_text", "ranked_kline_sightings", "depth_snapshots", "normalize_symbol", "parsed_klines", "parsed_depth",
]
