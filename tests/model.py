"""Plain-Python models of the jobs, row by row, used as brute-force checks in tests."""

from __future__ import annotations

import datetime as dt
import json
import struct

UTC = dt.timezone.utc


def read_varint(b: bytes, p: int, max_bytes: int = 10):
    u, shift = 0, 0
    for _ in range(max_bytes):
        if p >= len(b):
            return None, p
        x = b[p]
        p += 1
        u |= (x & 127) << shift
        shift += 7
        if x < 128:
            return (u >> 1) ^ -(u & 1), p
    return None, p


def decode_avro(b: bytes | None, layouts: dict[int, str]):
    """(schema_id, [values]) for one framed record, or None.  Layout letters: s string, b boolean."""
    if b is None or len(b) < 5 or b[0] != 0:
        return None
    sid = struct.unpack(">i", b[1:5])[0]
    layout = layouts.get(sid)
    if layout is None:
        return None
    p, vals = 5, []
    for t in layout:
        if t == "s":
            n, p = read_varint(b, p, 5)
            if n is None or n < 0 or p + n > len(b):
                return None
            vals.append(b[p:p + n].decode("utf-8", "replace"))
            p += n
        else:
            if p >= len(b) or b[p] not in (0, 1):
                return None
            vals.append(b[p] == 1)
            p += 1
    return (sid, vals) if p == len(b) else None


def encode_varint(n: int) -> bytes:
    u = (n << 1) ^ (n >> 63)
    u &= (1 << 64) - 1
    out = bytearray()
    while True:
        if u < 128:
            out.append(u)
            return bytes(out)
        out.append((u & 127) | 128)
        u >>= 7


def encode_string(s: str) -> bytes:
    data = s.encode("utf-8")
    return encode_varint(len(data)) + data


USER_LAYOUTS = {101: "ssssb", 102: "ssssb", 103: "s"}
KINDS = {101: "UserCreated", 102: "UserUpdated", 103: "UserValidated"}


def user_events(rows):
    """Decoded user events from raw rows (dicts), identical rows once."""
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        if r["value"] is None:
            out.append(dict(partition=r["partition"], offset=r["offset"], ts=r["timestamp"], key=key,
                            kind="Tombstone", id=None, firstName=None, lastName=None, emailAddress=None, validated=None))
            continue
        d = decode_avro(bytes(r["value"]), USER_LAYOUTS)
        if d is None:
            continue
        sid, v = d
        if sid == 103:
            fields = dict(id=v[0], firstName=None, lastName=None, emailAddress=None, validated=None)
        else:
            fields = dict(id=v[0], firstName=v[1], lastName=v[2], emailAddress=v[3], validated=v[4])
        out.append(dict(partition=r["partition"], offset=r["offset"], ts=r["timestamp"], key=key, kind=KINDS[sid], **fields))
    return out


def changelog(events):
    """The fold, key by key in offset order: rows (id, partition, offset, ts, deleted, first, last, email, validated)."""
    by_key: dict[str, list] = {}
    for e in events:
        if e["key"] is not None:
            by_key.setdefault(e["key"], []).append(e)
    out, rejected = [], []
    for key, evs in by_key.items():
        state = None
        for e in sorted(evs, key=lambda x: x["offset"]):
            if e["kind"] in ("UserCreated", "UserUpdated"):
                state = [e["firstName"], e["lastName"], e["emailAddress"], e["validated"]]
                out.append((key, e["partition"], e["offset"], e["ts"], False, *state))
            elif e["kind"] == "UserValidated":
                if state is None:
                    rejected.append((e["partition"], e["offset"]))
                    continue
                state[3] = True
                out.append((key, e["partition"], e["offset"], e["ts"], False, *state))
            else:
                state = None
                out.append((key, e["partition"], e["offset"], e["ts"], True, None, None, None, None))
    return out, rejected


def json_event(value: bytes | None, event_type: str | None):
    """The strict JSON decode of one record: (kind, id, first, last, email, validated) or None."""
    if value is None or event_type not in ("UserCreated", "UserValidated"):
        return None
    try:
        text = bytes(value).decode("utf-8")
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(pairs, list):
        return None
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        return None
    obj = dict(pairs)
    if not isinstance(obj.get("id"), str):
        return None
    if event_type == "UserValidated":
        return ("UserValidated", obj["id"], None, None, None, None) if keys == ["id"] else None
    if not set(keys) <= {"id", "firstName", "lastName", "emailAddress", "validated"}:
        return None
    for k in ("firstName", "lastName", "emailAddress"):
        if k in obj and obj[k] is not None and not isinstance(obj[k], str):
            return None
    if "validated" in obj and not isinstance(obj["validated"], bool):
        return None
    return ("UserCreated", obj["id"], obj.get("firstName"), obj.get("lastName"), obj.get("emailAddress"),
            obj.get("validated", False))


def event_type(headers) -> str | None:
    found = None
    for h in headers or []:
        if h["key"] == "EventType":
            found = h["value"]
    return None if found is None else bytes(found).decode("utf-8", "replace")
