"""Live-feed messages: encoding stored rows, decoding a feed, routing it.

A message is a (channel, value) row: the channel names the symbol
('candles:BTCUSDT', 'orderbook:BTCUSDT') or the all-symbols feed
('candles:all'), and the value is JSON text. Decimals are sent as
fixed-point text with 8 places, rendered from the decimal itself, so a zero
is '0.00000000' and never '0E-8'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.decimals import fixed_text
from marketlake.operators.joins import sized_side
from marketlake.schemas import PRICE
from marketlake.timeframes import TIMEFRAMES

ALL = "all"
CANDLE_FIELDS = ["open_price", "high_price", "low_price", "close_price", "volume", "quote_volume"]
CANDLE_KEYS = ["open", "high", "low", "close", "volume", "quote_volume"]


def _on_both_channels(rows: DataFrame, kind: str, value) -> DataFrame:
    channels = F.array(F.concat(F.lit(f"{kind}:"), F.col("symbol")), F.lit(f"{kind}:{ALL}"))
    return rows.select(F.explode(channels).alias("channel"), "symbol", "timestamp", value.alias("value"))


def publish_candles(candles: DataFrame) -> DataFrame:
    """Each bar as a nine-field JSON message on its symbol's channel and on
    the all-symbols channel. Taker columns are not sent."""
    value = F.to_json(F.struct(
        "symbol", "timestamp", *[fixed_text(c, 8).alias(k) for c, k in zip(CANDLE_FIELDS, CANDLE_KEYS)],
        "trades"))
    return _on_both_channels(candles, "candles", value)


def _levels_text(side: str):
    # named_struct keeps the field names inside the lambda, where aliases are not kept
    return F.transform(side, lambda lv: F.named_struct(
        F.lit("price"), fixed_text(lv["price"], 8), F.lit("quantity"), fixed_text(lv["quantity"], 8)))


def publish_books(books: DataFrame) -> DataFrame:
    """Each snapshot as a JSON message on its symbol's channel and on the
    all-symbols channel; levels as {price, quantity} text, in stored order."""
    value = F.to_json(F.named_struct(
        F.lit("symbol"), F.col("symbol"), F.lit("timestamp"), F.col("timestamp"),
        F.lit("last_update_id"), F.col("last_update_id"),
        F.lit("bids"), _levels_text("bids"), F.lit("asks"), _levels_text("asks")))
    return _on_both_channels(books, "orderbook", value)


_CANDLE_MESSAGE = ("struct<symbol:string, timestamp:bigint, open:string, high:string, low:string, close:string,"
                   " volume:string, quote_volume:string, trades:int>")


def read_messages(messages: DataFrame, kind: str = "candles") -> DataFrame:
    """Typed candle updates from a (channel, value) feed.

    Only the all-symbols channel is read, so each update appears once;
    values that are not a JSON object are skipped without stopping the job.
    """
    if kind != "candles":
        raise ValueError(f"unsupported message kind {kind!r}")
    feed = messages.filter(F.col("channel") == f"{kind}:{ALL}")
    is_object = F.json_object_keys("value").isNotNull()
    parsed = feed.filter(is_object).select(F.from_json("value", _CANDLE_MESSAGE).alias("m")).filter(
        F.col("m").isNotNull())
    return parsed.select(
        "m.symbol", "m.timestamp",
        *[F.col(f"m.{k}").try_cast(PRICE).alias(c) for c, k in zip(CANDLE_FIELDS, CANDLE_KEYS)],
        F.col("m.trades").alias("trades"))


def _field(name: str, kind: str):
    return F.try_variant_get("message", f"$.{name}", kind)


def _is(name: str, *types: str):
    """Whether a field has one of the JSON types."""
    return F.schema_of_variant(_field(name, "variant")).rlike(f"^({'|'.join(types)})")


def _parsed(messages: DataFrame, channel: str) -> DataFrame:
    """The messages of one channel whose value is one JSON document. It is parsed
    as part of a larger object, since the parser would not mind text behind it."""
    whole = F.concat(F.lit('{"documents": ['), "value", F.lit('], "closed": true}'))
    held = messages.filter(F.col("channel") == channel).withColumn("held", F.try_parse_json(whole))
    alone = F.try_variant_get("held", "$.closed", "boolean") & F.try_variant_get("held", "$.documents[1]", "variant").isNull()
    return held.filter(alone).withColumn("message", F.try_variant_get("held", "$.documents[0]", "variant")).drop("held")


def read_candle_feed(messages: DataFrame) -> DataFrame:
    """Typed candle updates with their place in the feed (message_id, sent_at).

    Read are the messages of the all-symbols channel that are a JSON object with a
    text symbol, a whole-number timestamp and trade count, and six decimals, as
    text or numbers, that fit decimal(20,8). Any other message is skipped, and one
    sent again gives another row."""
    prices = [_field(key, "string").try_cast(PRICE).alias(column) for key, column in zip(CANDLE_KEYS, CANDLE_FIELDS)]
    whole = _is("symbol", "STRING") & _is("timestamp", "BIGINT") & _is("trades", "BIGINT")
    for key in CANDLE_KEYS:
        whole = whole & _is(key, "STRING", "BIGINT", "DECIMAL", "DOUBLE")
    typed = _parsed(messages, f"candles:{ALL}").filter(whole).select(
        "message_id", "sent_at", F.upper(F.trim(_field("symbol", "string"))).alias("symbol"),
        _field("timestamp", "bigint").alias("timestamp"), *prices, _field("trades", "bigint").alias("trades"))
    return typed.dropna(subset=CANDLE_FIELDS)


def read_book_messages(messages: DataFrame) -> DataFrame:
    """Typed order-book snapshots of the all-symbols channel.

    A message counts if it is a JSON object with a text symbol, whole-number
    timestamp and last_update_id, and arrays bids and asks in which every level
    has a price and a quantity that fit decimal(20,8); one bad level drops it.
    Levels keep their order, and a snapshot sent again gives another row."""
    def levels(side: str):
        return F.transform(_field(side, "array<variant>"), lambda level: F.named_struct(*(
            part for name in ("price", "quantity") for part in (
                F.lit(name), F.when(F.schema_of_variant(F.try_variant_get(level, f"$.{name}", "variant")).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"),
                                    F.try_variant_get(level, f"$.{name}", "string").try_cast(PRICE))))))

    def whole(side: str):
        return F.forall(side, lambda level: level["price"].isNotNull() & level["quantity"].isNotNull())

    typed = _parsed(messages, f"orderbook:{ALL}").filter(
        _is("symbol", "STRING") & _is("timestamp", "BIGINT") & _is("last_update_id", "BIGINT")).select(
        "message_id", F.upper(F.trim(_field("symbol", "string"))).alias("symbol"), _field("timestamp", "bigint").alias("timestamp"),
        _field("last_update_id", "bigint").alias("last_update_id"), levels("bids").alias("bids"), levels("asks").alias("asks"))
    return typed.filter(whole("bids") & whole("asks"))


def normalized_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscriptions with defaults applied: symbol 'all' (others
    upper-cased), timeframe '1', type 'candles'; invalid timeframes dropped."""
    symbol = F.coalesce(F.col("symbol"), F.lit(ALL))
    symbol = F.when(symbol == ALL, symbol).otherwise(F.upper(symbol))
    timeframe = F.coalesce(F.col("timeframe"), F.lit("1"))
    kind = F.coalesce(F.col("type"), F.lit("candles"))
    subs = subscriptions.select("client_id", symbol.alias("symbol"), timeframe.alias("timeframe"),
                                kind.alias("type"))
    return subs.filter(F.col("timeframe").isin(*TIMEFRAMES)).distinct()


def route_updates(updates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deliveries of per-symbol updates to subscribers: a subscription
    receives an update when its timeframe is '1', its type is the update's
    type, and its symbol is the update's or 'all'. Each client receives each
    update once.

    ``updates`` has channel, symbol, timestamp and type. Every update is
    looked up under two keys, its symbol and 'all', against the distinct
    subscriptions, which are broadcast when their count allows it.
    """
    subs = sized_side(normalized_subscriptions(subscriptions).filter(F.col("timeframe") == "1")
                      .select("client_id", F.col("symbol").alias("key"), "type").distinct())
    keyed = updates.select("channel", "symbol", "timestamp", "type",
                           F.explode(F.array(F.col("symbol"), F.lit(ALL))).alias("key"))
    return (keyed.join(subs, ["key", "type"])
            .select("client_id", "channel", "symbol", "timestamp").distinct())
