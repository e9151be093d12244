"""Validate JSON values against a JSON Schema using a single native Spark expression."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    substring,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_variant_get,
    when,
)

Schema = Mapping | bool

_ANNOTATION_KEYWORDS = set(
    """$schema $id $comment $defs definitions title description default examples format deprecated
    readOnly writeOnly discriminator""".split()
)
_STRUCTURAL_KEYWORDS = {
    "allOf",
    "required",
    "properties",
    "additionalProperties",
    "prefixItems",
    "items",
}
_SUBSCHEMA_KEYWORDS = {"additionalProperties", "items", "not"}
_SUBSCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf", "prefixItems"}
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"

# Maps each min/max keyword to the JSON type it applies to and the comparison that violates it.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}

# Possible first characters of serialized JSON, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
}


def find_violations(value: Column, schema: Schema) -> Column:
    """Return a variant's schema violations as sorted messages like ``$.filter.tags[0]: type``.

    A SQL null has no violations.

    Supports ``type``, ``enum``, ``const``, ``pattern``, ``multipleOf``, ``uniqueItems``, the
    bounds on numbers, lengths and sizes, ``required``, ``properties``, ``additionalProperties``,
    ``prefixItems``, ``items``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, and local, non-recursive
    ``$ref``. Any other validation keyword raises a ValueError instead of being silently ignored.
    """
    return array_sort(
        array_distinct(_find_violations(value, _inline_refs(schema, schema), lit("$")))
    )


def _inline_refs(
    schema: Schema, root: Schema, ref_stack: tuple[str, ...] = ()
) -> Schema:
    """Return the schema with annotations removed and each ``$ref`` inlined under ``allOf``."""
    if isinstance(schema, bool):
        return schema
    inlined = {
        keyword: schema[keyword]
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    }
    for keyword, constraint in inlined.items():
        if keyword in _SUBSCHEMA_KEYWORDS:
            inlined[keyword] = _inline_refs(constraint, root, ref_stack)
        elif keyword in _SUBSCHEMA_LIST_KEYWORDS:
            inlined[keyword] = [
                _inline_refs(subschema, root, ref_stack) for subschema in constraint
            ]
        elif keyword == "properties":
            inlined[keyword] = {
                name: _inline_refs(constraint[name], root, ref_stack)
                for name in constraint
            }
    if (pointer := inlined.pop("$ref", None)) is not None:
        if pointer in ref_stack:
            raise ValueError(f"The schema refers to {pointer!r} recursively")
        target = _inline_refs(
            _resolve_pointer(pointer, root), root, (*ref_stack, pointer)
        )
        inlined["allOf"] = [*inlined.get("allOf", []), target]
    return inlined


def _resolve_pointer(pointer: str, root: Schema) -> Schema:
    """Return the subschema referenced by a JSON pointer (RFC 6901)."""
    node = {"#": root}
    for token in unquote(pointer).split("/"):
        key = token.replace("~1", "/").replace("~0", "~")
        try:
            node = node[int(key) if isinstance(node, list) else key]
        except (LookupError, TypeError):
            raise ValueError(f"The schema has nothing at {pointer!r}") from None
    return node


def _find_violations(value: Column, schema: Schema, path: Column) -> Column:
    if isinstance(schema, bool):
        violations = [_report(lit(not schema), path, "not allowed")]
    else:
        keywords = [
            keyword for keyword in schema if keyword not in _STRUCTURAL_KEYWORDS
        ]
        violations = [
            _report(_violates_keyword(value, keyword, schema[keyword]), path, keyword)
            for keyword in keywords
        ]
        violations.extend(
            _find_violations(value, subschema, path)
            for subschema in schema.get("allOf", [])
        )
        violations.extend(
            [
                *_property_violations(value, schema, path),
                *_item_violations(value, schema, path),
            ]
        )
    empty = array().cast("array<string>")
    return when(value.isNull(), empty).otherwise(
        flatten(array_compact(array(empty, *violations)))
    )


def _report(is_violated: Column, path: Column, rule: str) -> Column:
    return when(is_violated, array(concat(path, lit(f": {rule}"))))


def _matches_schema(value: Column, schema: Schema) -> Column:
    return size(_find_violations(value, schema, lit(""))) == 0


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _cast_variant(value: Column, spark_type: str) -> Column:
    return try_variant_get(value, "$", spark_type)


def _any_of(conditions: Iterator[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _violates_keyword(value: Column, keyword: str, constraint) -> Column:
    if keyword == "type":
        json_types = [constraint] if isinstance(constraint, str) else constraint
        return ~_any_of(_has_type(value, json_type) for json_type in json_types)
    if keyword in ("enum", "const"):
        choices = map(json.dumps, constraint if keyword == "enum" else [constraint])
        return ~_any_of(
            to_json(value) == to_json(parse_json(lit(choice))) for choice in choices
        )
    if keyword == "anyOf":
        return ~_any_of(_matches_schema(value, subschema) for subschema in constraint)
    if keyword == "oneOf":
        return (
            sum(
                (
                    _matches_schema(value, subschema).cast("int")
                    for subschema in constraint
                ),
                lit(0),
            )
            != 1
        )
    if keyword == "not":
        return _matches_schema(value, constraint)
    if keyword == "pattern":
        return _has_type(value, "string") & ~_cast_variant(value, "string").rlike(
            constraint
        )
    if keyword == "multipleOf":
        # Use decimals when the values fit: in floating point, 0.3 is not a multiple of 0.1.
        exact_remainder = try_mod(
            _cast_variant(value, _EXACT_DECIMAL_TYPE),
            lit(str(constraint)).try_cast(_EXACT_DECIMAL_TYPE),
        )
        remainder = coalesce(
            exact_remainder, try_mod(_cast_variant(value, "double"), lit(constraint))
        )
        return _has_type(value, "number") & (remainder != 0)
    if keyword == "uniqueItems":
        items = transform(
            _cast_variant(value, "array<variant>"), lambda item: to_json(item)
        )
        return lit(constraint) & (array_size(array_distinct(items)) < array_size(items))
    if keyword in _BOUNDS:
        json_type, violates_bound = _BOUNDS[keyword]
        measures = {
            "number": _cast_variant(value, "double"),
            "string": length(_cast_variant(value, "string")),
            "array": array_size(_cast_variant(value, "array<variant>")),
            "object": array_size(
                map_keys(_cast_variant(value, "map<string, variant>"))
            ),
        }
        return _has_type(value, json_type) & violates_bound(
            measures[json_type], constraint
        )
    raise ValueError(f"The schema keyword {keyword!r} is not supported")


def _property_violations(
    value: Column, schema: Mapping, path: Column
) -> Iterator[Column]:
    """Yield violation arrays for an object's properties. Non-object values have no violations."""
    members = _cast_variant(value, "map<string, variant>")
    properties = schema.get("properties", {})

    def validate_property(name: Column, subschema: Schema) -> Column:
        return _find_violations(
            try_element_at(members, name), subschema, concat_ws(".", path, name)
        )

    for name in map(lit, schema.get("required", [])):
        yield _report(
            ~map_contains_key(members, name), concat_ws(".", path, name), "required"
        )
    for name, subschema in properties.items():
        yield validate_property(lit(name), subschema)
    if (additional_schema := schema.get("additionalProperties", True)) is not True:
        additional_keys = F.filter(
            map_keys(members), lambda name: ~name.isin(*properties)
        )
        yield flatten(
            transform(
                additional_keys, lambda name: validate_property(name, additional_schema)
            )
        )


def _item_violations(value: Column, schema: Mapping, path: Column) -> Iterator[Column]:
    """Yield violation arrays for an array's items. Non-array values have no violations."""
    items = _cast_variant(value, "array<variant>")
    prefix_schemas = schema.get("prefixItems", [])

    def validate_item(item: Column, index: Column, subschema: Schema) -> Column:
        return _find_violations(item, subschema, format_string("%s[%d]", path, index))

    for index, subschema in enumerate(prefix_schemas):
        yield validate_item(get(items, index), lit(index), subschema)
    if "items" in schema:
        violations = transform(
            items, lambda item, index: validate_item(item, index, schema["items"])
        )
        yield flatten(
            F.filter(violations, lambda _, index: index >= len(prefix_schemas))
        )
