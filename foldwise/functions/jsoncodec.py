"""Strict JSON for user events and request bodies, as built-in column expressions.

Spark's ``from_json`` converts any scalar into a string field, so it cannot
tell ``"x"`` from ``5``.  These helpers parse text into a VARIANT and check
the JSON type of each field with ``schema_of_variant``, which keeps the types
exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_FIELDS = ["id", "firstName", "lastName", "emailAddress", "validated"]
NAME_FIELDS = ["firstName", "lastName", "emailAddress"]


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null.

    White space around the object is allowed; duplicate keys and other text
    after it are refused.  The text is parsed as the first element of an array
    whose second is its own digest: text that ends early or runs on cannot
    leave the digest in second place.
    """
    digest = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    parsed = F.try_variant_get(pair, "$[0]", "variant")
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT<"))
    return F.when(is_object & (F.try_variant_get(pair, "$[1]", "string") == digest), parsed)


def json_type(obj: Column, name: str) -> Column:
    """JSON type of a member: STRING, BOOLEAN, BIGINT, VOID (null), OBJECT<...>, ...; null when absent."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def string_member(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"$.{name}", "string")


def keys_within(text: Column, allowed: list[str]) -> Column:
    """True when every key of the JSON object text is among ``allowed``."""
    keys = F.json_object_keys(text)
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) == F.lit(0), F.lit(False))


def string_or_null(obj: Column, name: str) -> Column:
    """True when the member is absent, null or a string."""
    t = json_type(obj, name)
    return t.isNull() | t.isin("STRING", "VOID")


def decode_user_json(value: Column, event_type: Column) -> Column:
    """A JSON user record as struct(kind, id, firstName, lastName, emailAddress, validated).

    ``UserCreated`` must be an object with a string ``id`` and other keys only
    among the user fields, names strings or null, ``validated`` a boolean
    (absent means false).  ``UserValidated`` must be an object holding only a
    string ``id``.  Anything else, including invalid UTF-8, gives null.
    """
    text = value.cast("string")
    obj = F.when(F.is_valid_utf8(text), parse_object(text))
    id_ok = json_type(obj, "id") == F.lit("STRING")
    vt = json_type(obj, "validated")
    created_ok = (
        id_ok
        & keys_within(text, USER_FIELDS)
        & string_or_null(obj, "firstName")
        & string_or_null(obj, "lastName")
        & string_or_null(obj, "emailAddress")
        & (vt.isNull() | (vt == F.lit("BOOLEAN")))
    )
    validated_ok = id_ok & keys_within(text, ["id"])
    created = F.struct(
        F.lit("UserCreated").alias("kind"),
        string_member(obj, "id").alias("id"),
        string_member(obj, "firstName").alias("firstName"),
        string_member(obj, "lastName").alias("lastName"),
        string_member(obj, "emailAddress").alias("emailAddress"),
        F.coalesce(F.variant_get(obj, "$.validated", "boolean"), F.lit(False)).alias("validated"),
    )
    validated = F.struct(
        F.lit("UserValidated").alias("kind"),
        string_member(obj, "id").alias("id"),
        F.lit(None).cast("string").alias("firstName"),
        F.lit(None).cast("string").alias("lastName"),
        F.lit(None).cast("string").alias("emailAddress"),
        F.lit(None).cast("boolean").alias("validated"),
    )
    return (
        F.when((event_type == F.lit("UserCreated")) & F.coalesce(created_ok, F.lit(False)), created)
        .when((event_type == F.lit("UserValidated")) & F.coalesce(validated_ok, F.lit(False)), validated)
    )


def parse_request_body(body: Column) -> Column:
    """A create or update body as struct(firstName, lastName, emailAddress), or null when refused.

    The body must be one JSON object whose known fields are strings or null;
    unknown fields are ignored and missing ones are null.
    """
    obj = parse_object(body)
    ok = obj.isNotNull()
    for name in NAME_FIELDS:
        ok = ok & string_or_null(obj, name)
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(*[string_member(obj, n).alias(n) for n in NAME_FIELDS]),
    )


def to_compact_json(fields: dict[str, Column]) -> Column:
    """Compact JSON object of ``fields`` in the given order, nulls written as null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})
