"""Parsers from raw lines to typed rows, as column expressions.

Each parser classifies a line in one projection: it computes the typed
fields with ``try_cast``/``try_to_timestamp`` (so a bad value never fails
the job) and a ``reason`` that is null for valid lines.  Callers split the
classified frame into the parsed rows and the quarantine of rejects.  All of
it is JVM-side and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space removed around numeric fields: space, tab, CR and LF.
NUMBER_PADDING = " \t\r\n"

#: An optional sign and decimal digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

#: A decimal number: optional sign, digits with at most one point before, among or after them, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Access-log time: two-digit day, month, hour, minute, second; four-digit year.
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

# Whole-line patterns that only match lines certain to be valid: numbers short
# enough to fit their type, days up to 28 (valid in every month), no exponent.
# Filters try them first, so most lines are checked with one regular
# expression; any line they miss goes through the exact field checks.
_PAD = "[ \t\r\n]*"
_LONG = _PAD + "[+-]?[0-9]{1,18}" + _PAD
_INT = _PAD + "[+-]?[0-9]{1,9}" + _PAD
SURELY_VALID_BEHAVIOR = "(?s)\\A" + ",".join([_LONG, _LONG, _INT, "[^,]*", _LONG]) + "(,.*)?\\z"
SURELY_VALID_ACCESS = ("(?s)\\A[^ ]* [^ ]* [^ ]* (0[1-9]|1[0-9]|2[0-8])/(0[1-9]|1[0-2])/[1-9][0-9]{3}:"
                       "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [^ ]* [^ ]* .*\\z")
SURELY_VALID_ORDER = "(?s)\\A" + ",".join([_LONG, _LONG, _LONG, "[^,]*", _LONG]) + ",(" + _LONG + ")?(,.*)?\\z"
SURELY_VALID_SENSOR = "(?s)\\A[^,]*," + _LONG + "," + _PAD + "[+-]?[0-9]{1,15}(\\.[0-9]{1,15})?" + _PAD + "(,.*)?\\z"


#: Largest epoch second whose milliseconds, and window ends after them, fit 64 bits.
LAST_SECOND = 9 * 10 ** 15


def event_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null where no timestamp reaches that far."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000)))


def epoch_ms(seconds: Column) -> Column:
    """Epoch seconds as milliseconds; times beyond 285 million years count as that far away."""
    return F.greatest(F.least(seconds, F.lit(LAST_SECOND)), F.lit(-LAST_SECOND)) * F.lit(1000)


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` of a split line, null when the line is too short."""
    return F.get(fields, F.lit(i))


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(NUMBER_PADDING))


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """``text`` trimmed and read as an integer of ``type_name``, or null.

    Only a sign and digits are accepted; values outside the type's range
    give null.
    """
    t = _trimmed(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """``text`` trimmed and read as a double (decimal, exponent or NaN), or null."""
    t = _trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN) | (t == F.lit("NaN")), t.try_cast("double"))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


# --------------------------------------------------------------------------
# User behaviour messages: user_id,item_id,category_id,behavior,ts_s
# --------------------------------------------------------------------------

def classify_behavior(raw: DataFrame) -> DataFrame:
    """Typed behaviour fields plus ``reason`` (null when the line is valid).

    The line is split on every comma, keeping empty fields.  Fields 0, 1 and
    4 must be 64-bit integers and field 2 a 32-bit integer (after trimming
    white space); field 3 is the behaviour exactly as written.  Fields after
    the fifth are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    parts = raw.select(
        "*",
        F.size(fields).alias("_n"),
        integer_or_null(_field(fields, 0)).alias("user_id"),
        integer_or_null(_field(fields, 1)).alias("item_id"),
        integer_or_null(_field(fields, 2), "int").alias("category_id"),
        _field(fields, 3).alias("behavior"),
        integer_or_null(_field(fields, 4)).alias("ts_s"),
    )
    reason = _first_failure(
        (F.col("line").isNull(), "null line"),
        (F.col("_n") < 5, "fewer than 5 fields"),
        (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
        (F.col("item_id").isNull(), "item_id is not a 64-bit integer"),
        (F.col("category_id").isNull(), "category_id is not a 32-bit integer"),
        (F.col("ts_s").isNull(), "timestamp is not a 64-bit integer"),
    )
    return parts.withColumn("reason", reason).drop("_n")


def is_valid(classified: DataFrame, surely_valid: str) -> Column:
    """Validity of a classified line: the one-regex fast path, else the exact checks."""
    return F.col("line").rlike(surely_valid) | F.col("reason").isNull()


def parsed_behavior(classified: DataFrame) -> DataFrame:
    """Valid rows of a classified behaviour frame, typed."""
    return classified.where(is_valid(classified, SURELY_VALID_BEHAVIOR)).select(
        "msg_id", "user_id", "item_id", "category_id", "behavior",
        event_time(F.col("ts_s")).alias("ts"),
    )


def parse_user_behavior(raw: DataFrame) -> DataFrame:
    """``msg_id, user_id, item_id, category_id, behavior, ts`` of valid messages."""
    return parsed_behavior(classify_behavior(raw))


def behavior_rejects(raw: DataFrame) -> DataFrame:
    """Messages that fail parsing: ``msg_id, line, reason``."""
    return classify_behavior(raw).where(F.col("reason").isNotNull()).select("msg_id", "line", "reason")


def behavior_times(raw: DataFrame) -> DataFrame:
    """The narrow projection the hot-items jobs need: valid rows only.

    ``msg_id, item_id, category_id, behavior, ts_s`` - the event time stays
    in epoch seconds so that window arithmetic is exact integer arithmetic.
    """
    classified = classify_behavior(raw)
    return classified.where(is_valid(classified, SURELY_VALID_BEHAVIOR)).select(
        "msg_id", "item_id", "category_id", "behavior", "ts_s")


def behavior_event_ms(raw: DataFrame) -> DataFrame:
    """Every message with ``t_ms``, its event time in ms, null when the line is invalid.

    Computed in one projection and not filtered: jobs that order rows by
    arrival first run their window over all messages (an aggregate such as
    ``max`` skips the nulls) and drop the invalid rows afterwards, so the
    parse runs once per row instead of once in a pushed-down filter and
    again in the projection.
    """
    return classify_behavior(raw).select(
        "msg_id", "item_id", "category_id", "behavior", "ts_s",
        F.when(F.col("reason").isNull(), epoch_ms(F.col("ts_s"))).alias("t_ms"))


# --------------------------------------------------------------------------
# Access-log lines: ip user - dd/MM/yyyy:HH:mm:ss zone method url [...]
# --------------------------------------------------------------------------

def classify_access_log(raw: DataFrame) -> DataFrame:
    """Typed request fields plus ``reason`` (null when the line is valid).

    The line is split on every single space, keeping empty fields, so a
    doubled space shifts the later fields.  Field 3 must be a real calendar
    date-time ``dd/MM/yyyy:HH:mm:ss``, read as UTC; field 4 (zone) and the
    fields after the seventh are ignored.  Text fields are kept as written.
    """
    fields = F.split(F.col("line"), " ", -1)
    time_text = _field(fields, 3)
    parts = raw.select(
        "*",
        F.size(fields).alias("_n"),
        _field(fields, 0).alias("ip"),
        _field(fields, 1).alias("user_id"),
        F.when(time_text.rlike(LOG_TIME_PATTERN),
               F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT))).alias("ts"),
        _field(fields, 5).alias("method"),
        _field(fields, 6).alias("url"),
    )
    reason = _first_failure(
        (F.col("line").isNull(), "null line"),
        (F.col("_n") < 7, "fewer than 7 space-separated fields"),
        (F.col("ts").isNull(), "field 4 is not a dd/MM/yyyy:HH:mm:ss date-time"),
    )
    return parts.withColumn("reason", reason).drop("_n")


def parsed_access_log(classified: DataFrame) -> DataFrame:
    return classified.where(is_valid(classified, SURELY_VALID_ACCESS)).select(
        "seq", "ip", "user_id", "ts", "method", "url")


def parse_access_log(raw: DataFrame) -> DataFrame:
    """``seq, ip, user_id, ts, method, url`` of valid log lines."""
    return parsed_access_log(classify_access_log(raw))


def access_log_rejects(raw: DataFrame) -> DataFrame:
    """Log lines that fail parsing: ``seq, line, reason``."""
    doubtful = raw.where(~F.coalesce(F.col("line").rlike(SURELY_VALID_ACCESS), F.lit(False)))
    return classify_access_log(doubtful).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def request_times(raw: DataFrame) -> DataFrame:
    """The narrow projection the hot-pages jobs need: valid rows with ``t_ms``."""
    classified = classify_access_log(raw)
    return classified.where(is_valid(classified, SURELY_VALID_ACCESS)).select(
        "seq", "ip", "user_id", "ts", "method", "url", F.unix_millis("ts").alias("t_ms"))


def request_event_ms(raw: DataFrame) -> DataFrame:
    """Every log line with ``t_ms``, null when the line is invalid (see :func:`behavior_event_ms`)."""
    return classify_access_log(raw).select(
        "seq", "ip", "user_id", "ts", "method", "url",
        F.when(F.col("reason").isNull(), F.unix_millis("ts")).alias("t_ms"))


# --------------------------------------------------------------------------
# Sensor readings: sensor_id,ts_s,temperature
# --------------------------------------------------------------------------

def classify_sensor(raw: DataFrame) -> DataFrame:
    """Typed reading fields plus ``reason`` (null when the line is valid).

    Split on every comma keeping empty fields; at least three fields; field 1
    a 64-bit integer and field 2 a decimal number or NaN, both trimmed.  The
    id is kept exactly as written.  Fields after the third are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    parts = raw.select(
        "*",
        F.size(fields).alias("_n"),
        _field(fields, 0).alias("id"),
        integer_or_null(_field(fields, 1)).alias("ts_s"),
        decimal_or_null(_field(fields, 2)).alias("temperature"),
    )
    reason = _first_failure(
        (F.col("line").isNull(), "null line"),
        (F.col("_n") < 3, "fewer than 3 fields"),
        (F.col("ts_s").isNull(), "timestamp is not a 64-bit integer"),
        (F.col("temperature").isNull(), "temperature is not a number"),
    )
    return parts.withColumn("reason", reason).drop("_n")


def parsed_sensor(classified: DataFrame) -> DataFrame:
    return classified.where(is_valid(classified, SURELY_VALID_SENSOR)).select(
        "seq", "recv_ts", "id", "ts_s", "temperature")


def parse_sensor_reading(raw: DataFrame) -> DataFrame:
    """``seq, recv_ts, id, ts_s, temperature`` of valid readings."""
    return parsed_sensor(classify_sensor(raw))


def sensor_rejects(raw: DataFrame) -> DataFrame:
    """Sensor lines that fail parsing: ``seq, line, reason``."""
    return classify_sensor(raw).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


# --------------------------------------------------------------------------
# Order events: order_id,user_id,item_id,event,ts_s,due_s
# --------------------------------------------------------------------------

def classify_order(raw: DataFrame) -> DataFrame:
    """Typed order fields plus ``reason`` (null when the line is valid).

    Split on every comma keeping empty fields; at least six fields.  Fields 0,
    1, 2 and 4 must be 64-bit integers after trimming; so must field 5, the
    payment deadline, unless nothing is left of it (null then).  The event is
    kept exactly as written.  Fields after the sixth are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    parts = raw.select(
        "*",
        F.size(fields).alias("_n"),
        integer_or_null(_field(fields, 0)).alias("order_id"),
        integer_or_null(_field(fields, 1)).alias("user_id"),
        integer_or_null(_field(fields, 2)).alias("item_id"),
        _field(fields, 3).alias("event"),
        integer_or_null(_field(fields, 4)).alias("ts_s"),
        integer_or_null(_field(fields, 5)).alias("due_s"),
        (_trimmed(_field(fields, 5)) == "").alias("_no_deadline"),
    )
    reason = _first_failure(
        (F.col("line").isNull(), "null line"),
        (F.col("_n") < 6, "fewer than 6 fields"),
        (F.col("order_id").isNull(), "order_id is not a 64-bit integer"),
        (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
        (F.col("item_id").isNull(), "item_id is not a 64-bit integer"),
        (F.col("ts_s").isNull(), "timestamp is not a 64-bit integer"),
        (F.col("due_s").isNull() & ~F.col("_no_deadline"), "deadline is not a 64-bit integer"),
    )
    return parts.withColumn("reason", reason).drop("_n", "_no_deadline")


def parse_order_event(raw: DataFrame) -> DataFrame:
    """``seq, recv_ts, order_id, user_id, item_id, event, ts_s, due_s`` of valid order events."""
    classified = classify_order(raw)
    return classified.where(is_valid(classified, SURELY_VALID_ORDER)).select(
        "seq", "recv_ts", "order_id", "user_id", "item_id", "event", "ts_s", "due_s")


def order_rejects(raw: DataFrame) -> DataFrame:
    """Order lines that fail parsing: ``seq, line, reason``."""
    return classify_order(raw).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


# ---------------------------------------------------------------- properties

def json_integer(text: str, name: str) -> Column:
    """The integer property ``name`` of a column that holds one JSON object; null for any other text.

    ``from_json`` stops reading where an object ends and ignores what follows.  Text with something after its
    object is no longer JSON once it stands inside a list or inside an outer object, so both are tried.
    """
    inside = F.from_json(F.concat(F.lit('{"o":'), text, F.lit("}")), f"o STRUCT<{name}: BIGINT>")["o"][name]
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{name}: BIGINT>>")
    return F.when(inside.isNotNull() & listed.isNotNull(), inside)
