"""JSON messages: encoding posts for the topics and decoding topic values.

Decoding parses each value once into Spark's VARIANT type, so the JSON type
of every field can be checked (a numeric id keeps every digit, an object is
not an id) without a Python parser. Bad records are labelled with a reason
instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 in UTC with microseconds (the session zone is UTC).
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LIVE_FIELDS = ("id", "text")
ARCHIVE_FIELDS = ("id", "user", "waktu", "hastag", "text")
TOPIC_FIELDS = {"live_statuses": LIVE_FIELDS, "archive_posts": ARCHIVE_FIELDS}

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def encode_status(df: DataFrame) -> Column:
    """Every column of the row as one JSON object; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": ISO_UTC_MICROS})


def live_message() -> Column:
    """A status as the live topic carries it: id (a JSON number), text,
    created_at (epoch ms), lang and user {id, screen_name}, plus the reply
    parent and place."""
    return F.to_json(
        F.struct(
            F.col("id"),
            F.col("text"),
            F.unix_millis("created_at").alias("created_at"),
            F.col("lang"),
            F.struct(F.col("user_id").alias("id"), F.col("screen_name")).alias("user"),
            F.col("in_reply_to_status_id"),
            F.col("place"),
        )
    )


def encode_post() -> Column:
    """An archive post as five strings: id, user, waktu, hastag, text."""
    return F.to_json(
        F.struct(
            F.col("id"),
            F.col("username").alias("user"),
            F.col("time_of_day").alias("waktu"),
            F.col("hashtags").alias("hastag"),
            F.col("text"),
        )
    )


def _is_numeric(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC) | type_name.startswith("DECIMAL")


def parse_json_value(value: Column) -> Column:
    """The JSON value that ``value`` consists of, as a variant; null if anything else is in it.

    The parser ignores what follows a first value. So the text is parsed as the first
    element of an array whose second is the text's own hash: only a text that is one
    value and nothing more leaves the hash there.
    """
    mark = F.xxhash64(value).cast("string")
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]'))))
    alone = F.transform(
        listed,
        lambda v: F.when(
            (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull(),
            F.try_variant_get(v, "$[0]", "variant"),
        ),
    )
    return F.element_at(alone, 1)


def _as_text(value: Column, v: Column, field: str, kind: Column) -> Column:
    """A field as text; numbers as decimals with every digit."""
    found = F.try_variant_get(v, f"$.{field}", "string")
    # fractions, exponents and very long numbers: the variant may round them
    written = F.from_json(value, f"`{field}` string")[field]
    plain = F.regexp_replace(written.try_cast("decimal(38,15)").cast("string"), r"\.?0*$", "")
    exact = F.when(written.rlike(r"[eE]|\.0$"), F.coalesce(plain, written)).otherwise(written)
    return F.when(_is_numeric(kind) & (kind != "BIGINT"), exact).otherwise(found)


def _decoded(value: Column, v: Column, fields: tuple[str, ...], string_fields: tuple[str, ...], optional: tuple[str, ...], keep: tuple[str, ...]) -> Column:
    """struct<reason, *keep> of a parsed value ``v``; the fields are null unless it is good (reason null).

    A value is good when it is one JSON object, every field not in
    ``optional`` is present and not null, ``id`` is a non-empty string or a
    number, and each of ``string_fields`` is a JSON string.
    """
    types = {f: F.schema_of_variant(F.try_variant_get(v, f"$.{f}", "variant")) for f in fields}
    missing = bad_type = F.lit(False)
    for f in fields:
        if f not in optional:
            missing = missing | types[f].isNull() | (types[f] == "VOID")
    for f in string_fields:
        bad_type = bad_type | (types[f] != "STRING")
    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(v.isNull(), F.lit("bad JSON"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not an object"))
        .when(missing, F.lit("missing field"))
        .when(~((types["id"] == "STRING") | _is_numeric(types["id"])), F.lit("bad id type"))
        .when(F.try_variant_get(v, "$.id", "string") == "", F.lit("empty id"))
        .when(bad_type, F.lit("wrong field type"))
    )
    found = F.transform(
        F.array(reason), lambda r: F.struct(r.alias("reason"), *[F.when(r.isNull(), _as_text(value, v, f, types[f])).alias(f) for f in keep])
    )
    return F.element_at(found, 1)


def _with_decoded(records: DataFrame, decode: Callable[[Column, Column], Column], *columns: str) -> DataFrame:
    """``columns`` of the records and the fields of the struct that ``decode`` makes of text and parsed value.

    Each value is parsed once: the lambda binds it, and no filter on what
    comes out of a generator is moved below it, where it would parse again.
    """
    text = F.array(F.col("value").cast("string"))
    found = F.transform(text, lambda value: F.element_at(F.transform(F.array(parse_json_value(value)), lambda v: decode(value, v)), 1))
    return records.select(*columns, F.inline_outer(found))


def decode_messages(
    records: DataFrame,
    fields: tuple[str, ...],
    string_fields: tuple[str, ...] = (),
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Records plus ``reason``, ``good`` and one string column per field (null unless good)."""
    out = _with_decoded(records, lambda value, v: _decoded(value, v, fields, string_fields, optional, fields), "*")
    return out.select(*records.columns, "reason", F.col("reason").isNull().alias("good"), *fields)


def decode_topic(records: DataFrame) -> DataFrame:
    """Both topics at once: topic, partition, offset, good, id, text, reason.

    Live values need id and text; archive values need all five fields.
    """

    def decode(value: Column, v: Column) -> Column:
        live, archive = (_decoded(value, v, fields, (), (), LIVE_FIELDS) for fields in (LIVE_FIELDS, ARCHIVE_FIELDS))
        return F.when(F.col("topic") == "live_statuses", live).otherwise(archive)

    out = _with_decoded(records, decode, "topic", "partition", "offset")
    return out.select("topic", "partition", "offset", F.col("reason").isNull().alias("good"), "id", "text", "reason")
