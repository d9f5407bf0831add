"""Validate JSON by compiling a JSON Schema into a Spark expression over a variant column."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    to_json,
    try_element_at,
    when,
)

# Patterns matching the canonical serialization of each JSON type.
_TYPES = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
    "boolean": r"^(true|false)",
    "null": r"^null",
}
_VALIDATION_KEYWORDS = set(
    "type enum minimum maximum items properties required additionalProperties".split()
)
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return a non-null boolean column indicating whether a variant satisfies `schema`.

    Raises `ValueError` if the schema uses an unsupported keyword.
    """
    if isinstance(schema, bool):
        return lit(schema)
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}."
        )
    checks = (
        coalesce(check, lit(True)) for check in _build_keyword_checks(value, schema)
    )
    return reduce(and_, checks, lit(True))


def _build_keyword_checks(value: Column, schema: Mapping) -> Iterator[Column]:
    """Yield the keyword checks. Each is null for a missing value or a type it does not apply to."""
    text = to_json(value)
    number = text.try_cast("double")
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield text.rlike("|".join(_TYPES[name] for name in type_names))
    if "enum" in schema:
        yield text.isin(
            [to_json(parse_json(lit(json.dumps(x)))) for x in schema["enum"]]
        )
    if "minimum" in schema:
        yield number >= schema["minimum"]
    if "maximum" in schema:
        yield number <= schema["maximum"]
    if "items" in schema:
        yield forall(
            value.try_cast("array<variant>"),
            lambda x: conforms_to_schema(x, schema["items"]),
        )

    fields = value.try_cast("map<string,variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield map_contains_key(fields, name)
    for name, subschema in properties.items():
        field = try_element_at(fields, lit(name))
        yield when(field.isNotNull(), conforms_to_schema(field, subschema))
    if (additional_schema := schema.get("additionalProperties")) is not None:
        yield forall(
            map_entries(fields),
            lambda e: e.key.isin(*properties)
            | conforms_to_schema(e.value, additional_schema),
        )
