"""Schema-registry framed Avro, encoded and decoded with built-in Spark expressions.

A framed value is one zero byte, a four-byte big-endian schema id and the Avro
binary body of one record.  The records handled here are flat: their fields
are strings, booleans, ints, longs or dates (an int with the ``date`` logical
type), or a union of one of these with null.  Variable-length integers use Avro's zig-zag encoding.

The codec is compiled from the schemas in the registry into column
expressions (built-in functions and lambda functions), so decoding runs in
the executors' JVMs; no Python worker touches the records.  Decoding is strict: a body
must hold exactly one record of its schema with no bytes left over, and a
boolean byte must be 0 or 1.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import utf8_text

SUPPORTED_TYPES = ("string", "boolean", "int", "long", "date")
FRAME_BYTES = 5


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str


@dataclass(frozen=True)
class AvroSchema:
    schema_id: int
    full_name: str
    fields: tuple[AvroField, ...]

    @property
    def name(self) -> str:
        return self.full_name.rsplit(".", 1)[-1]

    @property
    def layout(self) -> tuple[str, ...]:
        return tuple(f.type for f in self.fields)


def _value_type(avro_type: str) -> str:
    """The type of a field's values: ``string`` for ``null,string`` too."""
    return avro_type.removeprefix("null,").removesuffix(",null")


def _branch_bytes(avro_type: str) -> tuple[int, int]:
    """How a union of null and a type marks a null and a value: the branch number in zig-zag encoding."""
    return (0, 2) if avro_type.startswith("null,") else (2, 0)


def _field_type(spec) -> str | None:
    if isinstance(spec, list) and len(spec) == 2 and spec.count("null") == 1:
        kinds = [s if s == "null" else _field_type(s) for s in spec]
        return None if None in kinds else ",".join(kinds)
    if isinstance(spec, str):
        return spec if spec in ("string", "boolean", "int", "long") else None
    if isinstance(spec, dict):
        if spec.get("logicalType") == "date" and spec.get("type") == "int":
            return "date"
        if spec.get("logicalType") is None and isinstance(spec.get("type"), str):
            return _field_type(spec["type"])
    return None


def parse_schema(schema_id: int, record_name: str, schema_json: str) -> AvroSchema | None:
    """Parse a registry schema; None when it is not a flat record of supported types."""
    try:
        spec = json.loads(schema_json)
    except (TypeError, ValueError):
        return None
    if not isinstance(spec, dict) or spec.get("type") != "record":
        return None
    fields = []
    for f in spec.get("fields", []):
        t = _field_type(f.get("type"))
        if t is None:
            return None
        fields.append(AvroField(f["name"], t))
    return AvroSchema(int(schema_id), record_name, tuple(fields))


def registry_schemas(registry: DataFrame, record_names: list[str] | None = None) -> list[AvroSchema]:
    """Read the registry as planning metadata.

    The registry holds one row per schema version, independent of the data
    volume.
    """
    rows = registry.select("schema_id", "record_name", "schema")
    if record_names is not None:
        rows = rows.where(F.col("record_name").isin(list(record_names)))
    out = []
    for r in rows.collect():
        s = parse_schema(r["schema_id"], r["record_name"], r["schema"])
        if s is not None:
            out.append(s)
    return sorted(out, key=lambda s: s.schema_id)


def schema_by_name(schemas: list[AvroSchema], simple_name: str) -> AvroSchema:
    """The latest registered schema whose record name ends with ``simple_name``."""
    matches = [s for s in schemas if s.name == simple_name]
    if not matches:
        raise KeyError(f"no schema for record {simple_name} in the registry")
    return matches[-1]


# ---------------------------------------------------------------- decoding


def frame_schema_id(value: Column) -> Column:
    """Schema id of a framed value, or null when the value is not framed.

    The id is an unsigned 32-bit number, so it is kept as a bigint.
    """
    framed = (F.octet_length(value) >= FRAME_BYTES) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable once and evaluate ``body`` on it."""
    return F.transform(F.array(value), body)[0]


def _window(value: Column, pos: Column, width: int) -> Column:
    """Up to ``width`` (<= 7) bytes from ``pos`` as an unsigned big-endian number, right-padded with zeros."""
    return F.conv(F.rpad(F.hex(value.substr(pos, F.lit(width))), 2 * width, "0"), 16, 10).cast("bigint")


def _varint(value: Column, pos: Column, max_bytes: int, body) -> Column:
    """Read an unsigned base-128 varint at ``pos`` and call ``body(n, u)``.

    ``n`` is the number of bytes used and ``u`` the unsigned value; both are
    null when the varint is unterminated or runs past the end of the value.
    """
    avail = F.octet_length(value) - pos + F.lit(1)
    widths = [min(5, max_bytes - start) for start in range(0, max_bytes, 5)]

    def with_windows(ws: list[Column]) -> Column:
        byte_cols = []
        for w, width in zip(ws, widths):
            for i in range(width):
                byte_cols.append(F.shiftright(w, 8 * (width - 1 - i)).bitwiseAND(F.lit(255)))
        # The first byte below 128 ends the varint.
        n = F.lit(None).cast("int")
        for i in reversed(range(max_bytes)):
            n = F.when(byte_cols[i] < F.lit(128), F.lit(i + 1)).otherwise(n)

        def with_n(n: Column) -> Column:
            acc = F.lit(0).cast("bigint")
            for i in range(max_bytes):
                part = F.shiftleft(byte_cols[i].bitwiseAND(F.lit(127)), 7 * i)
                acc = acc.bitwiseOR(F.when(F.lit(i) < n, part).otherwise(F.lit(0).cast("bigint")))
            return body(n, F.when(n.isNotNull(), acc))

        return _let(F.when(n <= avail, n), with_n)

    if len(widths) == 1:
        general = _let(_window(value, pos, widths[0]), lambda w: with_windows([w]))
    else:
        general = _let(
            _window(value, pos, widths[0]),
            lambda w0: _let(_window(value, pos + F.lit(5), widths[1]), lambda w1: with_windows([w0, w1])),
        )
    # Most varints (string lengths below 64 bytes, small numbers) are one byte.
    first = F.when(avail >= F.lit(1), F.conv(F.hex(value.substr(pos, F.lit(1))), 16, 10).cast("bigint"))
    return _let(first, lambda b: F.when(b < F.lit(128), body(F.lit(1), b)).otherwise(general))


def _unzigzag(u: Column) -> Column:
    return F.shiftrightunsigned(u, 1).bitwiseXOR(-(u.bitwiseAND(F.lit(1))))


def _step(value: Column, avro_type: str, acc: Column) -> Column:
    """Decode one field at ``acc.p``: the next accumulator (p null once decoding failed)."""
    p, vals = acc["p"], acc["vals"]
    size = F.octet_length(value)

    def failed() -> Column:
        return F.struct(F.lit(None).cast("int").alias("p"), vals.alias("vals"))

    def advanced(next_p: Column, text: Column) -> Column:
        return F.struct(next_p.cast("int").alias("p"), F.array_append(vals, text).alias("vals"))

    if avro_type != _value_type(avro_type):
        null, present = _branch_bytes(avro_type)
        branch = F.when(p <= size, F.conv(F.hex(value.substr(p, F.lit(1))), 16, 10).cast("int"))
        inner = _let(F.struct((p + F.lit(1)).alias("p"), vals.alias("vals")), lambda moved: _step(value, _value_type(avro_type), moved))
        step = F.when(branch == null, advanced(p + F.lit(1), F.lit(None).cast("string"))).when(branch == present, inner).otherwise(failed())
    elif avro_type == "string":
        def body(n: Column, u: Column) -> Column:
            ln = _unzigzag(u)
            start = p + n
            ok = n.isNotNull() & (ln >= 0) & (start + ln - F.lit(1) <= size)
            return F.when(ok, advanced(start + ln, utf8_text(value.substr(start, ln.cast("int"))))).otherwise(failed())
        step = _varint(value, p, 5, body)
    elif avro_type == "boolean":
        b = F.conv(F.hex(value.substr(p, F.lit(1))), 16, 10).cast("int")
        ok = (p <= size) & b.isin(0, 1)
        step = F.when(ok, advanced(p + F.lit(1), F.when(b == F.lit(1), F.lit("true")).otherwise(F.lit("false")))).otherwise(failed())
    else:
        def body(n: Column, u: Column) -> Column:
            z = _unzigzag(u)
            ok = n.isNotNull()
            if avro_type != "long":
                ok = ok & z.between(-(2**31), 2**31 - 1)
            return F.when(ok, advanced(p + n, z.cast("string"))).otherwise(failed())
        step = _varint(value, p, 10 if avro_type == "long" else 5, body)
    return F.when(p.isNull(), acc).otherwise(step)


def _decode_layout(value: Column, start: Column, layout: tuple[str, ...]) -> Column:
    """Decode one field layout: an array of the fields as text, or null when the body is not one record.

    Each field's step is bound to a lambda variable and the next step reads
    it once, so the expression grows linearly with the number of fields.
    """
    init = F.struct(start.cast("int").alias("p"), F.array().cast("array<string>").alias("vals"))

    def chain(acc: Column, i: int) -> Column:
        if i == len(layout):
            return F.when(acc["p"] == F.octet_length(value) + F.lit(1), acc["vals"])
        return _let(_step(value, layout[i], acc), lambda nxt: chain(nxt, i + 1))

    return chain(init, 0)


def _typed(text: Column, avro_type: str) -> Column:
    if avro_type == "string":
        return text
    if avro_type == "boolean":
        return text == F.lit("true")
    if avro_type == "int":
        return text.cast("int")
    if avro_type == "long":
        return text.cast("bigint")
    return F.date_from_unix_date(text.cast("int"))


def _barrier(decoded: Column) -> Column:
    """Compute the decoded struct once, in its own projection.

    Readers of the struct take several fields from it.  A projection holding a
    non-deterministic expression is never merged into its readers nor crossed
    by predicate pushdown, so the decoder is not copied into each of them;
    ``spark_partition_id() >= 0`` is always true and costs one comparison.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), decoded)


def _layouts(schemas: list[AvroSchema]) -> dict[tuple[str, ...], list[AvroSchema]]:
    layouts: dict[tuple[str, ...], list[AvroSchema]] = {}
    for s in schemas:
        layouts.setdefault(s.layout, []).append(s)
    return layouts


def _decoded_texts(value: Column, sid: Column, schemas: list[AvroSchema]) -> Column:
    """The fields as text for the row's schema id, or null."""
    out = F.lit(None).cast("array<string>")
    for layout, members in _layouts(schemas).items():
        ids = [m.schema_id for m in members]
        out = F.when(sid.isin(ids), _decode_layout(value, F.lit(FRAME_BYTES + 1), layout)).otherwise(out)
    return out


def with_avro_decoded(df: DataFrame, value_col: str, schemas: list[AvroSchema], out: str = "avro") -> DataFrame:
    """Decode framed Avro values whose schema id is among ``schemas``.

    Adds the struct column ``out`` with ``schema_id``, ``record_name`` and the
    union of the schemas' fields (a name must have one type across them).  The
    struct is null when the value is null, not framed, framed with another
    schema id, or not exactly one record of its schema.
    """
    value = F.col(value_col)
    field_types: dict[str, str] = {}
    for s in schemas:
        for f in s.fields:
            if field_types.setdefault(f.name, _value_type(f.type)) != _value_type(f.type):
                raise ValueError(f"field {f.name} has two types across the schemas")

    def build(sid: Column) -> Column:
        def with_texts(texts: Column) -> Column:
            name_expr = F.lit(None).cast("string")
            for s in schemas:
                name_expr = F.when(sid == F.lit(s.schema_id), F.lit(s.full_name)).otherwise(name_expr)
            members = [sid.alias("schema_id"), name_expr.alias("record_name")]
            for fname, ftype in field_types.items():
                expr = F.lit(None)
                for s in schemas:
                    names = [f.name for f in s.fields]
                    if fname in names:
                        expr = F.when(sid == F.lit(s.schema_id), texts[names.index(fname)]).otherwise(expr)
                members.append(_typed(expr.cast("string"), ftype).alias(fname))
            return F.when(texts.isNotNull(), F.struct(*members))

        return _let(_decoded_texts(value, sid, schemas), with_texts)

    decoded = F.when(value.isNotNull(), _let(frame_schema_id(value), build))
    return df.withColumn(out, _barrier(decoded))


def with_avro_fields_as_text(df: DataFrame, value_col: str, schemas: list[AvroSchema], out: str = "fields") -> DataFrame:
    """Decode framed values generically: ``out`` is (record_name, array of (field, field_value as text))."""
    value = F.col(value_col)

    def build(sid: Column) -> Column:
        def with_texts(texts: Column) -> Column:
            result = F.lit(None)
            for s in schemas:
                pairs = []
                for i, f in enumerate(s.fields):
                    text = texts[i]
                    if _value_type(f.type) == "date":
                        text = F.date_format(F.date_from_unix_date(text.cast("int")), "yyyy-MM-dd")
                    pairs.append(F.struct(F.lit(f.name).alias("field"), text.alias("field_value")))
                entry = F.struct(F.lit(s.full_name).alias("record_name"), F.array(*pairs).alias("fields"))
                result = F.when(sid == F.lit(s.schema_id), entry).otherwise(result)
            return F.when(texts.isNotNull(), result)

        return _let(_decoded_texts(value, sid, schemas), with_texts)

    decoded = F.when(value.isNotNull(), _let(frame_schema_id(value), build))
    return df.withColumn(out, _barrier(decoded))


# ---------------------------------------------------------------- encoding


def _varint_bytes(u: Column) -> Column:
    """Unsigned base-128 varint of a bigint (negative values read as unsigned), as binary."""

    def encode(x: Column) -> Column:
        # Groups of 7 bits needed; a negative value uses all 64 bits.
        n = F.when(x < F.lit(0), F.lit(10)).otherwise(F.lit(9))
        for k in reversed(range(1, 9)):
            n = F.when((x >= F.lit(0)) & (x < F.lit(1 << (7 * k))), F.lit(k)).otherwise(n)

        def group(i: Column) -> Column:
            shifted = F.shiftrightunsigned(x, 63)
            for k in reversed(range(9)):
                shifted = F.when(i == F.lit(k), F.shiftrightunsigned(x, 7 * k)).otherwise(shifted)
            bits = shifted.bitwiseAND(F.lit(127))
            byte = F.when(i < n - F.lit(1), bits.bitwiseOR(F.lit(128))).otherwise(bits)
            return F.lpad(F.hex(byte), 2, "0")

        return F.unhex(F.concat_ws("", F.transform(F.sequence(F.lit(0), n - F.lit(1)), group)))

    return _let(u, encode)


def _zigzag(x: Column) -> Column:
    x = x.cast("bigint")
    return F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))


def encode_field(col: Column, avro_type: str) -> Column:
    """Avro binary encoding of one value (null in, null out, unless the type is a union with null)."""
    if avro_type != _value_type(avro_type):
        null, present = (F.unhex(F.lit(f"{b:02X}")) for b in _branch_bytes(avro_type))
        return F.when(col.isNull(), null).otherwise(F.concat(present, encode_field(col, _value_type(avro_type))))
    if avro_type == "string":
        b = col.cast("binary")
        return F.concat(_varint_bytes(_zigzag(F.octet_length(b))), b)
    if avro_type == "boolean":
        return F.when(col, F.unhex(F.lit("01"))).when(~col, F.unhex(F.lit("00")))
    if avro_type == "date":
        return _varint_bytes(_zigzag(F.unix_date(col)))
    if avro_type in ("int", "long"):
        return _varint_bytes(_zigzag(col))
    raise ValueError(f"unsupported Avro type {avro_type}")


def frame(schema_id: int) -> Column:
    return F.unhex(F.lit(f"00{schema_id:08X}"))


def encode_record(schema: AvroSchema, columns: dict[str, Column]) -> Column:
    """Framed Avro value of one record; null when a required field is null."""
    parts = [frame(schema.schema_id)]
    for f in schema.fields:
        parts.append(encode_field(columns[f.name], f.type))
    return F.concat(*parts)
