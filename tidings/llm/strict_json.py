"""Strict JSON parsing, schema validation and canonical serialization for training data."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Container, Iterator, Mapping
from typing import Any

_JSON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Maps each constraint keyword to the JSON type it applies to and a predicate on (value, keyword argument).
_CONSTRAINT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, min_length: len(text) >= min_length),
    "maxLength": ("string", lambda text, max_length: len(text) <= max_length),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, min_items: len(items) >= min_items),
    "maxItems": ("array", lambda items, max_items: len(items) <= max_items),
}
_COMBINATOR_KEYWORDS = {
    "allOf": all,
    "anyOf": any,
    "oneOf": lambda matches: sum(matches) == 1,
}
_STRUCTURAL_KEYWORDS = (
    "type",
    "enum",
    "const",
    "items",
    "properties",
    "required",
    "additionalProperties",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


class NestingTooDeepError(ValueError):
    """Raised when the input exceeds the maximum nesting depth, even if it is otherwise valid JSON."""


def parse(text: str, max_depth: int = 64) -> Any:
    """Parse JSON, raising ``ValueError`` on duplicate keys, non-finite numbers, lone surrogates or excessive nesting."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_unique_key_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        for node in walk(value, max_depth):
            if isinstance(node, str):
                node.encode()
    except RecursionError as error:
        raise NestingTooDeepError("nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize with sorted keys, no whitespace and minimal escaping. ``parse`` already normalizes 2.0 to 2."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def walk(value: Any, max_depth: float = math.inf) -> Iterator[Any]:
    """Recursively yield the value and all its nested keys and values."""
    if max_depth < 0:
        raise NestingTooDeepError("nested too deeply")
    yield value
    children = (
        (*value, *value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    for child in children:
        yield from walk(child, max_depth - 1)


def check_supported_keywords(schema: Mapping[str, Any]) -> None:
    """Raise ``ValueError`` if the schema uses keywords that ``iter_violations`` does not support."""
    if unsupported := schema.keys() - {
        *_CONSTRAINT_KEYWORDS,
        *_COMBINATOR_KEYWORDS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(
            f"these schema keywords are not supported: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items"),
        schema.get("additionalProperties"),
        *schema.get("properties", {}).values(),
    ]
    for subschema in (
        *subschemas,
        *(
            option
            for keyword in _COMBINATOR_KEYWORDS
            for option in schema.get(keyword, ())
        ),
    ):
        if isinstance(subschema, Mapping):
            check_supported_keywords(subschema)


def iter_violations(
    value: Any, schema: Mapping[str, Any], path: str = "$", exempt: Container[str] = ()
) -> Iterator[str]:
    """Yield ``keyword at path`` for each JSON Schema violation. Strings in ``exempt`` match any schema."""
    if isinstance(value, str) and value in exempt:
        return
    for keyword, (json_type, predicate) in _CONSTRAINT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{keyword} at {path}"
    for keyword, predicate in _COMBINATOR_KEYWORDS.items():
        if keyword in schema and not predicate(
            not any(iter_violations(value, subschema, path, exempt))
            for subschema in schema[keyword]
        ):
            yield f"{keyword} at {path}"
    types = schema.get("type", list(_JSON_TYPES))
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"type at {path}"
    elif "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"enum at {path}"
    elif "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"const at {path}"
    elif isinstance(value, list):
        for i, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", {}), f"{path}[{i}]", exempt
            )
    elif isinstance(value, dict):
        yield from (
            f"required at {path}.{key}"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            if property_schema is False:
                yield f"additionalProperties at {path}.{key}"
            elif property_schema is not True:
                yield from iter_violations(
                    value[key], property_schema, f"{path}.{key}", exempt
                )


def _build_unique_key_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError("not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
