"""Trip messages: building them from trip files and decoding them from the topic.

Producers turn trip-file rows into JSON messages keyed by a trip id; the
consumer decodes each record's value back into trip columns.  Both directions
are plain column expressions (``to_json``, ``from_json``, ``try_parse_json``),
so they run unchanged on a batch of records or on a stream.

Decoding accepts a value when it is UTF-8 JSON for one object whose known
fields, when present and not null, have the right JSON type: numbers for ids,
counts and amounts (a bare ``NaN`` counts as a number and becomes NULL), a
string for ``trip_id`` and ISO text that parses to a real time for the two trip
times.  Unknown keys are ignored.  Every other record is rejected with the
first reason that applies, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.timefn import epoch_seconds_text, iso_text, parse_iso

# --- building messages -------------------------------------------------------

# Trip-file columns a message cannot be built without, with the reject reason
# of each, in the order they are checked.
REQUIRED_FOR_MESSAGE = [
    ("VendorID", "missing vendor"),
    ("tpep_pickup_datetime", "missing pickup time"),
    ("PULocationID", "missing pickup location"),
    ("DOLocationID", "missing dropoff location"),
    ("payment_type", "missing payment type"),
]

# Amount fields of a full message, and those a short (sample) message carries.
FULL_AMOUNTS = ["fare_amount", "tip_amount", "tolls_amount", "total_amount",
                "congestion_surcharge", "airport_fee"]
SHORT_AMOUNTS = ["fare_amount", "tip_amount", "total_amount"]


def message_trip_id(vendor: str = "VendorID", pickup: str = "tpep_pickup_datetime",
                    zone: str = "PULocationID") -> Column:
    """``<vendor>_<pickup epoch seconds>_<pickup zone>``, e.g. ``2_1704067200.0_132``.

    The epoch reads the zone-less pickup as UTC.  NULL when any part is NULL.
    The id is not unique: trips of one vendor, second and zone share it.
    """
    return F.concat(F.col(vendor).cast("string"), F.lit("_"), epoch_seconds_text(pickup),
                    F.lit("_"), F.col(zone).cast("string"))


def trip_id_keys(raw: DataFrame) -> DataFrame:
    """Each trip-file row with its message id; nothing is deduplicated."""
    return raw.select(message_trip_id().alias("trip_id"), "VendorID", "tpep_pickup_datetime",
                      "PULocationID")


def reject_reason() -> Column:
    """The first missing required column of a trip-file row, or NULL if convertible."""
    expr = None
    for col, reason in REQUIRED_FOR_MESSAGE:
        expr = (F.when(F.col(col).isNull(), F.lit(reason)) if expr is None
                else expr.when(F.col(col).isNull(), F.lit(reason)))
    return expr


def unconvertible_rows(raw: DataFrame) -> DataFrame:
    """Trip-file rows a producer cannot turn into messages, with the reason."""
    return (raw.select(reject_reason().alias("reject_reason"), *[F.col(f"`{c}`") for c in raw.columns])
            .filter(F.col("reject_reason").isNotNull()))


def convertible_rows(raw: DataFrame) -> DataFrame:
    """Trip-file rows that have every column a message needs."""
    cond = None
    for col, _ in REQUIRED_FOR_MESSAGE:
        term = F.col(col).isNotNull()
        cond = term if cond is None else cond & term
    return raw.filter(cond)


def normalize_messages(raw: DataFrame, full: bool = True, sent_at: Column | None = None,
                       whole_seconds: bool = False) -> DataFrame:
    """Convertible trip-file rows in the message layout (16 fields, or 12 when not ``full``).

    Times become ISO text with a ``T`` (fractional seconds only when non-zero,
    or cut to whole seconds); a missing passenger count becomes 1; in full
    messages missing congestion and airport fees become 0.0 and the send time
    is added as ``ingestion_timestamp``.
    """
    rows = convertible_rows(raw)

    def iso(c: str) -> Column:
        text = iso_text(c)
        return F.substring(text, 1, 19) if whole_seconds else text

    cols = [
        message_trip_id().alias("trip_id"),
        F.col("VendorID").cast("int").alias("vendor_id"),
        iso("tpep_pickup_datetime").alias("pickup_datetime"),
        iso("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.coalesce(F.col("passenger_count"), F.lit(1)).cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
    ]
    if full:
        cols += [
            F.col("tolls_amount").cast("double").alias("tolls_amount"),
            F.col("total_amount").cast("double").alias("total_amount"),
            F.coalesce(F.col("congestion_surcharge"), F.lit(0.0)).cast("double").alias("congestion_surcharge"),
            F.coalesce(F.col("Airport_fee"), F.lit(0.0)).cast("double").alias("airport_fee"),
            iso_text(sent_at if sent_at is not None else F.localtimestamp()).alias("ingestion_timestamp"),
        ]
    else:
        cols.append(F.col("total_amount").cast("double").alias("total_amount"))
    return rows.select(*cols)


def json_value(columns: list[str], prefix: str = "") -> Column:
    """UTF-8 JSON bytes of one object holding ``columns`` (read from ``prefix``).

    Missing amounts are written as bare ``NaN`` (as JSON producers in Python
    do), other missing fields as ``null``.
    """
    amounts = [c for c in columns if c in FULL_AMOUNTS or c == "trip_distance"]
    fields = [F.coalesce(F.col(prefix + c), F.lit(float("nan"))).alias(c) if c in amounts
              else F.col(prefix + c).alias(c) for c in columns]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if amounts:
        bare = F.regexp_replace(text, f'"({"|".join(amounts)})":"NaN"', '"$1":NaN')
        text = F.when(text.contains('"NaN"'), bare).otherwise(text)
    return F.encode(text, "UTF-8")


def encode_messages(messages: DataFrame, keyed: bool = True) -> DataFrame:
    """Kafka ``key`` and ``value`` columns: the trip id as UTF-8 and the row as JSON.

    Unkeyed messages get a NULL key.
    """
    key = F.encode(F.col("trip_id"), "UTF-8") if keyed else F.lit(None).cast("binary")
    return messages.select(key.alias("key"), json_value(messages.columns).alias("value"))


# --- decoding messages -------------------------------------------------------

# Known message fields and their JSON kinds.
STRING_FIELDS = ["trip_id", "pickup_datetime", "dropoff_datetime", "ingestion_timestamp", "borough"]
INTEGER_FIELDS = ["vendor_id", "passenger_count", "pickup_location_id", "dropoff_location_id",
                  "payment_type"]
DOUBLE_FIELDS = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
                 "congestion_surcharge", "airport_fee"]
TIME_FIELDS = ["pickup_datetime", "dropoff_datetime"]

# Decoding schema.  String fields are read as variants, so their JSON kind can
# be checked without a second parse; numbers are read as doubles, so that 2 and
# 2.0 both decode.  A known numeric field holding anything but a number (and any
# text that is not one JSON object) fills the corrupt-record column.
CORRUPT_FIELD = "_corrupt"
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType()) for f in STRING_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in INTEGER_FIELDS + DOUBLE_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["null value", "empty value", "not utf-8", "not json", "not an object",
                  "bad field type", "bad time"]


def _json_kind(variant: Column, path: str = "$") -> Column:
    """Type name of a variant (or of one of its fields); NULL when absent."""
    if path == "$":
        return F.schema_of_variant(variant)
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Classify topic records and decode accepted values.

    Adds ``accepted`` (boolean), ``reject_reason`` (NULL when accepted) and
    ``msg``, a struct of the known fields with numbers as doubles and ``NaN``
    as NULL.  Works on batch and streaming frames with Kafka's columns.

    Each value is parsed once by the lenient parser (which accepts a bare
    ``NaN``).  Only the rare records it flags are parsed again strictly, to
    tell a broken text from a non-object.  The verdict comes from a one-row
    ``inline`` generator: filters on it cannot be pushed below a generator's
    output, so a downstream ``filter(accepted)`` never copies the parser into
    itself.  Decoded fields are built above the generator, only when used.
    """
    value = F.col("value")
    text = value.cast("string")
    parsed = records.select(
        "*", text.alias("_t"),
        F.from_json(text, MESSAGE_SCHEMA, {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE",
                                           "columnNameOfCorruptRecord": CORRUPT_FIELD}).alias("_m"))
    t, m = F.col("_t"), F.col("_m")
    # The strict parser rejects a bare NaN; replacing it with 0 keeps each field's kind.
    strict = F.try_parse_json(F.regexp_replace(t, r"(?<![\w\"])-?NaN(?![\w\"])", "0"))
    broken = (F.when(strict.isNull(), F.lit("not json"))
              .when(~t.rlike(r"^\s*\{"), F.lit("not an object"))
              .otherwise(F.lit("bad field type")))
    bad_string = F.lit(False)
    for f in STRING_FIELDS:
        kind = _json_kind(m[f])
        bad_string = bad_string | (kind.isNotNull() & ~kind.isin("STRING", "VOID"))
    # The lenient parser also reads the quoted text "NaN" as a number.  Only
    # rows holding such a value look up whether the field itself was quoted.
    quoted_number = F.lit(False)
    for f in INTEGER_FIELDS + DOUBLE_FIELDS:
        quoted = F.coalesce(_json_kind(strict, f"$.{f}") == "STRING", F.lit(False))
        quoted_number = quoted_number | F.when(F.isnan(m[f]), quoted).otherwise(F.lit(False))
    beyond = F.lit(False)  # numbers that their column can't hold
    for f in INTEGER_FIELDS:
        beyond = beyond | (~F.isnan(m[f]) & (F.abs(m[f]) > F.lit(float(2 ** 31 - 1))))
    for f in DOUBLE_FIELDS:
        beyond = beyond | (F.abs(m[f]) == F.lit(float("inf")))
    # The parser stops after the first object.  A text with one closing brace, at
    # its end, holds nothing more; others are read again as a list of objects.
    several = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<map<string,string>>", {"allowNonNumericNumbers": "true"})
    more_text = F.when(t.rlike(r"^[^}]*\}\s*$"), F.lit(False)).otherwise(F.coalesce(F.size(several) != 1, F.lit(True)))
    times = {f: parse_iso(F.variant_get(m[f], "$", "string")) for f in TIME_FIELDS}
    bad_time = F.lit(False)
    for f in TIME_FIELDS:
        bad_time = bad_time | (m[f].isNotNull() & ~F.is_variant_null(m[f]) 
                               & (times[f].isNull() | ~F.variant_get(m[f], "$", "string").rlike(r"^\s*\d+-\d+-\d+")))
    reason = (F.when(value.isNull(), F.lit("null value"))
              .when(F.octet_length(value) == 0, F.lit("empty value"))
              .when(~F.is_valid_utf8(t), F.lit("not utf-8"))
              .when(m.isNull() | m[CORRUPT_FIELD].isNotNull(), broken)
              .when(more_text, F.lit("not json"))
              .when(bad_string | quoted_number | beyond, F.lit("bad field type"))
              .when(bad_time, F.lit("bad time")))
    verdict = F.struct(reason.alias("reject_reason"))
    judged = parsed.select(*records.columns, "_m", F.inline(F.array(verdict)))
    # Decoded fields are built above the generator from the parsed struct, so a
    # query that needs only the verdict never builds them.
    clean = F.struct(
        *[F.variant_get(m[f], "$", "string").alias(f) for f in STRING_FIELDS],
        *[F.nanvl(m[f], F.lit(None).cast("double")).alias(f) for f in INTEGER_FIELDS + DOUBLE_FIELDS])
    accepted = F.col("reject_reason").isNull()
    return judged.select(*records.columns, "reject_reason", accepted.alias("accepted"),
                         F.when(accepted, clean).alias("msg"))


def decode_summary(records: DataFrame) -> DataFrame:
    """Per record: partition, offset, whether it is accepted, and the reject reason."""
    return decode_messages(records).select("partition", "offset", "accepted", "reject_reason")


def accepted_messages(records: DataFrame) -> DataFrame:
    """Accepted records with their decoded fields flattened next to the Kafka columns."""
    return (decode_messages(records).filter(F.col("accepted"))
            .select("partition", "offset", "msg.*"))


def _int(f: str) -> Column:
    return F.col(f).try_cast("int")


def conform_texttime(accepted: DataFrame, now: Column | None = None) -> DataFrame:
    """The 13-column landed layout that keeps trip times as the text sent."""
    return accepted.select(
        "trip_id", _int("vendor_id").alias("vendor_id"), "pickup_datetime", "dropoff_datetime",
        _int("passenger_count").alias("passenger_count"), "trip_distance",
        _int("pickup_location_id").alias("pickup_location_id"),
        _int("dropoff_location_id").alias("dropoff_location_id"),
        _int("payment_type").alias("payment_type"), "fare_amount", "tip_amount", "total_amount",
        (now if now is not None else F.localtimestamp()).alias("ingestion_timestamp"))


def conform_typed(accepted: DataFrame, now: Column | None = None) -> DataFrame:
    """The 14-column landed layout: real timestamps, text vendor and payment codes, borough."""
    return accepted.select(
        "trip_id", _int("vendor_id").cast("string").alias("vendor_id"),
        parse_iso("pickup_datetime").alias("pickup_datetime"),
        parse_iso("dropoff_datetime").alias("dropoff_datetime"),
        _int("passenger_count").alias("passenger_count"), "trip_distance",
        _int("pickup_location_id").alias("pickup_location_id"),
        _int("dropoff_location_id").alias("dropoff_location_id"),
        _int("payment_type").cast("string").alias("payment_type"),
        "fare_amount", "tip_amount", "total_amount", "borough",
        (now if now is not None else F.localtimestamp()).alias("ingestion_time"))


def conform_ingest(accepted: DataFrame, now: Column | None = None) -> DataFrame:
    """The ingest stream's landed rows: every message field, with source coordinates."""
    return accepted.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "trip_id", _int("vendor_id").alias("vendor_id"),
        parse_iso("pickup_datetime").alias("pickup_datetime"),
        parse_iso("dropoff_datetime").alias("dropoff_datetime"),
        _int("passenger_count").alias("passenger_count"), "trip_distance",
        _int("pickup_location_id").alias("pickup_location_id"),
        _int("dropoff_location_id").alias("dropoff_location_id"),
        _int("payment_type").alias("payment_type"), "fare_amount", "tip_amount", "tolls_amount",
        "total_amount", "congestion_surcharge", "airport_fee",
        (now if now is not None else F.localtimestamp()).alias("ingestion_time"))


def message_rejects_by_reason(records: DataFrame) -> DataFrame:
    """Rejected records counted per reason."""
    return (decode_messages(records).filter(~F.col("accepted"))
            .groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .orderBy(F.desc("messages"), "reason"))


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Groups of records with identical key and value bytes, delivered twice or more."""
    return (records.filter(F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("copies") >= 2)
            .select(F.col("key").cast("string").alias("key_text"),
                    F.col("value").cast("string").alias("value_text"),
                    "copies", "first_timestamp", "last_timestamp"))


# Characters of the value shown by the inspector.
PREVIEW_CHARS = 200


def inspect_messages(records: DataFrame) -> DataFrame:
    """Records with Kafka coordinates, key text, a value preview and the value's size."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.substring(F.col("value").cast("string"), 1, PREVIEW_CHARS).alias("preview"),
        F.octet_length("value").alias("value_bytes"))


# Fields compared by the round-trip check, with how to read each side.
_ROUND_TRIP_FIELDS = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
                      "passenger_count", "trip_distance", "pickup_location_id",
                      "dropoff_location_id", "payment_type", "fare_amount", "tip_amount",
                      "tolls_amount", "total_amount", "congestion_surcharge", "airport_fee"]


def message_round_trip(raw: DataFrame) -> DataFrame:
    """Encode convertible trip rows, decode them again and compare field by field.

    Each row is encoded and decoded in place, a row-wise projection, so no join
    is needed to pair a message with its source.
    """
    normalized = normalize_messages(raw, full=True)
    cols = normalized.columns
    encoded = normalized.select(F.struct(*cols).alias("src"),
                                F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                F.lit(None).cast("binary").alias("key"),
                                json_value(cols).alias("value"))
    decoded = decode_messages(encoded)
    matches = F.col("accepted")
    for f in _ROUND_TRIP_FIELDS:
        src = F.col(f"src.{f}")
        got = F.col(f"msg.{f}")
        if f in TIME_FIELDS:
            src, got = parse_iso(src), parse_iso(got)
        elif f in INTEGER_FIELDS:
            got = got.cast("int")
        elif f in DOUBLE_FIELDS:
            src = F.nanvl(src, F.lit(None).cast("double"))
        matches = matches & src.eqNullSafe(got)
    return decoded.select(F.col("msg.trip_id").alias("trip_id"),
                          F.coalesce(matches, F.lit(False)).alias("matches"))
