"""A brute-force, pure-Python decoder of raw topic records, used as the oracle in tests."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def _type_ok(value, t) -> bool:
    if t == "string":
        return isinstance(value, str)
    if t == "null":
        return value is None
    if t == "boolean":
        return isinstance(value, bool)
    if t == "integer":
        if isinstance(value, bool):
            return False
        if isinstance(value, int):
            return -(2**63) <= value < 2**63
        return isinstance(value, float) and value.is_integer()
    if t == "number":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if t == "object":
        return isinstance(value, dict)
    if t == "array":
        return isinstance(value, list)
    raise ValueError(t)


def conforms(body: dict, schema: dict) -> bool:
    if not isinstance(body, dict):
        return False
    props = schema.get("properties", {})
    if any(name not in body for name in schema.get("required", [])):
        return False
    if schema.get("additionalProperties", True) is False and any(k not in props for k in body):
        return False
    for name, spec in props.items():
        if name in body:
            types = spec["type"] if isinstance(spec["type"], list) else [spec["type"]]
            if not any(_type_ok(body[name], t) for t in types):
                return False
    return True


def reason_of(topic, value, registry):
    if value is None:
        return None if topic == "users" else "null_value"
    if len(value) < 5:
        return "too_short"
    if value[0] != 0:
        return "bad_magic"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    schema = registry.get((f"{topic}-value", sid))
    if schema is None:
        return "unknown_schema"
    try:
        body = json.loads(value[5:].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_body"
    return None if conforms(body, schema) else "bad_body"


def decode(base_dir: str):
    """(records, registry): one dict per distinct record with reason, schema id and body."""
    reg = pq.read_table(f"{base_dir}/schema_registry.parquet").to_pylist()
    registry = {(r["subject"], r["schema_id"]): json.loads(r["schema"]) for r in reg}
    seen = {}
    for r in pq.read_table(f"{base_dir}/topic_dump.parquet").to_pylist():
        ident = (r["topic"], r["partition"], r["offset"])
        if ident in seen:
            continue
        reason = reason_of(r["topic"], r["value"], registry)
        body = None
        if reason is None and r["value"] is not None:
            body = json.loads(r["value"][5:].decode("utf-8"))
        sid = int.from_bytes(r["value"][1:5], "big", signed=True) if r["value"] and len(r["value"]) >= 5 else None
        seen[ident] = dict(r, reason=reason, body=body, schema_id=sid)
    return list(seen.values()), registry
