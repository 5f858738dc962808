"""Strict JSON reading and lossless JSON writing.

`from_json` alone is too forgiving for a feed that has to be accounted for: it accepts single
quotes and NaN, and it ignores whatever follows the first value. The functions here read a column
of text, or of UTF-8 bytes, only where all of it is one JSON value.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import expr, make_valid_utf8, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

_MEMBER_MAP_TYPE = MapType(StringType(), StringType())

# The kinds of JSON value that fit a field of each type.
_COMPATIBLE_JSON_TYPES = {
    "string": ("null", "string"),
    "bigint": ("null", "integer"),
    "double": ("null", "integer", "number"),
    "boolean": ("null", "boolean"),
    "struct": ("null", "object"),
    "array": ("null", "array"),
}

# A member name that no text can know.
_SENTINEL_KEY = f"seal_{uuid4().hex}"


def decode_payload(payload: Column) -> Column:
    """Decode UTF-8 bytes, turning bad ones into U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def serialize_object(columns: Sequence[str]) -> Column:
    """Write columns as one JSON object, in order, with nulls spelled out and times to the microsecond."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(struct(*columns), options)


def parse_object(column: str, schema: StructType) -> Column:
    """Read a text that is exactly one JSON object as a struct. Any other text gives null.

    A field takes the last member of exactly its name. A value of the wrong kind gives null in that
    field only, except that a string field takes any value as its JSON text.
    """
    return expr(_parse_typed(_json_text_sql(column), schema, schema))


def parse_objects(column: str, schema: StructType) -> Column:
    """Read one JSON array of objects, or one object, as an array of structs. Any other text gives null."""
    return expr(
        _parse_object_or_array(
            _json_text_sql(column),
            schema,
            lambda text, data_type: _parse_typed(text, data_type, schema),
        )
    )


def matches_schema(column: str, schema: StructType) -> Column:
    """Tell whether no field of an object has a value of the wrong kind. Any other text gives null."""
    as_text = StructType([StructField(field.name, StringType()) for field in schema])
    kinds = {
        _infer_json_type(
            f"marked[{_sql_literal(field.name)}]"
        ): field.dataType.simpleString()
        for field in schema
    }
    fits = " AND ".join(
        f"{kind} IN {_COMPATIBLE_JSON_TYPES[data_type]}"
        for kind, data_type in kinds.items()
    )
    return expr(
        _let(
            "marked",
            _parse_with_string_markers(_json_text_sql(column), as_text),
            f"if(marked IS NULL, NULL, {fits})",
        )
    )


def object_members(column: str) -> Column:
    """List the `name` and `kind` of each member of a text that is one JSON object, else give null.

    The kinds are string, integer (fits 64 bits), number, boolean, object, array and null. A repeated
    name is listed each time; `last_members` removes the ones that don't count.
    """
    return expr(
        _describe_members(
            _parse_with_string_markers(_json_text_sql(column), _MEMBER_MAP_TYPE)
        )
    )


def members_per_object(column: str) -> Column:
    """Give `object_members` for each object of a text that `parse_objects` accepts."""
    objects = _parse_object_or_array(
        _json_text_sql(column), _MEMBER_MAP_TYPE, _parse_with_string_markers
    )
    return expr(f"transform({objects}, members -> {_describe_members('members')})")


def deduplicate_members(column: str) -> Column:
    """Keep the last member of each name in a column of `object_members`."""
    return expr(_deduplicate_members_sql(f"`{column}`", "name"))


def find_incompatible_members(column: str, types: Mapping[str, str]) -> Column:
    """List, for each object of a text that `parse_objects` accepts, the values that no column can hold.

    `types` names each column's type: string, which takes anything, bigint, double, boolean, struct or
    array. Each value comes with its `field_name`, the `reason`, its `json_kind` and its `value_json`.
    """
    kind = _infer_json_type("member.value")
    cases = ["WHEN member.value IS NULL THEN NULL"]
    for data_type in sorted(set(types.values())):
        names = ", ".join(
            _sql_literal(name) for name in types if types[name] == data_type
        )
        fits = (
            "true"
            if data_type == "string"
            else f"{kind} IN {_COMPATIBLE_JSON_TYPES[data_type]}"
        )
        cases.append(
            f"WHEN member.key IN ({names}) THEN if({fits}, NULL, 'wrong_type')"
        )
    reason = f"CASE {' '.join(cases)} ELSE 'new_field' END"
    # Both forms take out the space that marked each string.
    quoted = _let(
        "listed",
        "to_json(array(substr(member.value, 2)))",
        "substr(listed, 2, length(listed) - 2)",
    )
    value = f"""if(startswith(member.value, ' '), {quoted}, replace(member.value, ':" ', ':"'))"""
    described = f"""struct(
        member.key AS field_name, {reason} AS reason, replace({kind}, 'integer', 'number') AS json_kind,
        {value} AS value_json)"""
    counting = _deduplicate_members_sql("entries", "key")
    unfit = f"transform(filter({counting}, member -> {reason} IS NOT NULL), member -> {described})"
    objects = _parse_object_or_array(
        _json_text_sql(column), _MEMBER_MAP_TYPE, _parse_with_string_markers
    )
    return expr(
        f"transform({objects}, members -> {_let('entries', 'map_entries(members)', unfit)})"
    )


def _deduplicate_members_sql(members: str, name: str) -> str:
    later_names = f"slice({members}.{name}, place + 2, size({members}))"
    last = f"filter({members}, (member, place) -> NOT array_contains({later_names}, member.{name}))"
    return f"if(size(array_distinct({members}.{name})) < size({members}), {last}, {members})"


def _json_text_sql(column: str) -> str:
    """Leave bad bytes to the parser, except the encoded surrogates that it counts unlike `decode_payload`."""
    text = f"string(`{column}`)"
    return f"if(contains(binary(`{column}`), X'ED'), make_valid_utf8({text}), {text})"


def _sql_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate a costly value once, however often the body refers to it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_wrapped(text: str, data_type: DataType) -> str:
    """Parse the text as the first member of an object, so that the parser has to get past its end.

    The only other member is named by the seal. A text that closes the object itself can't supply that.
    """
    frame = (
        StructType()
        .add(_SENTINEL_KEY, MapType(StringType(), data_type))
        .add("fault", StringType())
    )
    framed = f"""concat('{{"{_SENTINEL_KEY}":{{"item":', {text}, ',"{_SENTINEL_KEY}":null}}}}')"""
    return f"from_json({framed}, {_sql_literal(frame.json())}, {_STRICT_JSON_OPTIONS})"


def _unwrap_item(frame: str) -> str:
    members = f"{frame}.{_SENTINEL_KEY}"
    return f"if(map_keys({members}) = array('item', '{_SENTINEL_KEY}'), map_values({members})[0], NULL)"


def _parse_strict(text: str, data_type: DataType) -> str:
    return _let("whole", _parse_wrapped(text, data_type), _unwrap_item("whole"))


def _parse_typed(text: str, data_type: DataType, fields: StructType) -> str:
    """Parse once, and look again only at the few texts in which the parser skipped a value.

    A skipped value may hide broken syntax, or leave an earlier member of the same name standing.
    The second look checks the syntax, and sets each typed field to null before its value is read.
    """
    typed = "|".join(
        re.escape(field.name) for field in fields if field.dataType != StringType()
    )
    typed_member = _sql_literal(rf'([{{,]\s*)("(?:{typed})"\s*:)')
    with_resets = f"regexp_replace({text}, {typed_member}, '$1$2null,$2')"
    is_valid = f"{_parse_wrapped(text, StringType())}.fault IS NULL"
    choice = f"""CASE
        WHEN frame.fault IS NULL THEN {_unwrap_item("frame")}
        WHEN {is_valid} THEN {_parse_strict(with_resets, data_type)}
    END"""
    return _let("frame", _parse_wrapped(text, data_type), choice)


def _parse_with_string_markers(text: str, data_type: DataType) -> str:
    """Parse with a space put in front of every string value, which tells "12" from 12 once both are text."""
    return _parse_strict(rf"""regexp_replace({text}, ':\\s*"', '$0 ')""", data_type)


def _infer_json_type(marked: str) -> str:
    return f"""CASE
        WHEN startswith({marked}, ' ') THEN 'string'
        WHEN {marked} IS NULL THEN 'null'
        WHEN startswith({marked}, '{{') THEN 'object'
        WHEN startswith({marked}, '[') THEN 'array'
        WHEN contains({marked}, '.') THEN 'number'
        WHEN {marked} IN ('true', 'false') THEN 'boolean'
        WHEN try_cast({marked} AS BIGINT) IS NOT NULL THEN 'integer'
        ELSE 'number'
    END"""


def _describe_members(members: str) -> str:
    return f"transform(map_entries({members}), member -> struct(member.key AS name, {_infer_json_type('member.value')} AS kind))"


def _parse_object_or_array(
    text: str, item_type: DataType, parse: Callable[[str, DataType], str]
) -> str:
    is_one = rf"{text} RLIKE '\\A\\s*\\{{'"
    items = f"if({is_one}, array({parse(text, item_type)}), {parse(text, ArrayType(item_type))})"
    return _let(
        "found", items, "if(forall(found, item -> item IS NOT NULL), found, NULL)"
    )
