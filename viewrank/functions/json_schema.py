"""Compile JSON Schemas of record values into Spark column expressions.

Record bodies are validated JVM-side, row by row, with Spark's VARIANT
functions: the body is parsed once with ``try_parse_json`` and each schema
rule becomes a boolean expression over the parsed value. The subset covered
is what flat record schemas use: ``type`` (one type or a list), ``properties``,
``required`` and ``additionalProperties: false``. Other keywords are rejected
when the schema is compiled, so an unsupported schema fails loudly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATIONS = {"$schema", "$id", "title", "description", "$comment", "examples", "default"}
_SUPPORTED = _ANNOTATIONS | {"type", "properties", "required", "additionalProperties"}
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")


class UnsupportedSchema(ValueError):
    """The schema uses a keyword the compiler does not implement."""


def variant_path(name: str) -> str:
    """Variant path of a top-level field."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return f"$.{name}"
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, variant_path(name), "variant")


def type_matches(value: Column, json_type: str) -> Column:
    """True when the variant ``value`` is of JSON Schema type ``json_type``.

    ``integer`` accepts any number with no fractional part that fits in a
    64-bit integer, so ``1.0`` is an integer, as JSON Schema defines it.
    """
    kind = F.schema_of_variant(value)
    if json_type == "string":
        return kind == "STRING"
    if json_type == "boolean":
        return kind == "BOOLEAN"
    if json_type == "null":
        return F.is_variant_null(value)
    if json_type == "object":
        return kind.startswith("OBJECT")
    if json_type == "array":
        return kind.startswith("ARRAY")
    numeric = kind.isin(*_INTEGRAL) | F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        numeric = numeric | kind.startswith(prefix)
    if json_type == "number":
        return numeric
    if json_type == "integer":
        as_long = F.try_variant_get(value, "$", "bigint")
        as_double = F.try_variant_get(value, "$", "double")
        whole = kind.isin(*_INTEGRAL) | (
            numeric & as_long.isNotNull() & (as_double == as_long.cast("double"))
            & (F.try_variant_get(value, "$", "decimal(38,18)") == as_long.cast("decimal(38,18)"))
        )
        return F.coalesce(whole, F.lit(False))
    raise UnsupportedSchema(f"unknown JSON type {json_type!r}")


@dataclass(frozen=True)
class RecordSchema:
    """A compiled flat record schema."""

    properties: dict[str, tuple[str, ...]]
    required: tuple[str, ...]
    closed: bool

    @classmethod
    def parse(cls, text: str) -> "RecordSchema":
        doc = json.loads(text)
        unknown = set(doc) - _SUPPORTED
        if unknown:
            raise UnsupportedSchema(f"unsupported keywords {sorted(unknown)}")
        if doc.get("type", "object") != "object":
            raise UnsupportedSchema("record schemas must describe an object")
        props = {}
        for name, spec in doc.get("properties", {}).items():
            extra = set(spec) - _SUPPORTED
            if extra or "properties" in spec:
                raise UnsupportedSchema(f"property {name!r}: only 'type' is supported")
            types = spec.get("type")
            if types is None:
                raise UnsupportedSchema(f"property {name!r} has no type")
            props[name] = tuple(types) if isinstance(types, list) else (types,)
        closed = doc.get("additionalProperties", True) is False
        return cls(props, tuple(doc.get("required", ())), closed)

    def is_valid(self, parsed: Column, text: Column) -> Column:
        """Boolean column: the parsed body (and its source ``text``) conforms.

        The text must hold a single JSON object and nothing after it.
        """
        body = F.btrim(text, F.lit(" \t\r\n"))
        checks = [
            parsed.isNotNull(),
            type_matches(parsed, "object"),
            body.startswith("{") & body.endswith("}"),
        ]
        for name in self.required:
            checks.append(_field(parsed, name).isNotNull())
        for name, types in self.properties.items():
            value = _field(parsed, name)
            ok = F.lit(False)
            for t in types:
                ok = ok | type_matches(value, t)
            checks.append(value.isNull() | ok)
        if self.closed:
            allowed = F.array(*[F.lit(n) for n in self.properties]) if self.properties else F.array().cast("array<string>")
            checks.append(F.size(F.array_except(F.json_object_keys(text), allowed)) == 0)
        valid = checks[0]
        for c in checks[1:]:
            valid = valid & c
        return F.coalesce(valid, F.lit(False))


def extract(parsed: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` of a validated body as ``spark_type`` (null when absent or JSON null)."""
    return F.try_variant_get(parsed, variant_path(name), spark_type)


def fields_to_columns(parsed: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    return [extract(parsed, name, t).alias(name) for name, t in fields]
