"""Parse JSON objects against a schema, with strict syntax checks and lenient type handling.

``from_json`` alone ignores trailing text, returns partial results for truncated documents, and
misparses arrays of objects that contain other types. All of these occur in captured responses, so
each document is wrapped in an envelope whose trailing sentinel key confirms that it is complete.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, size, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from skillmill.functions.evaluation import bind

# Randomized so that a document cannot forge the end of the envelope.
_SENTINEL_KEY = secrets.token_hex(6)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse ``text`` with ``schema_ddl``; return null unless it is one complete, valid JSON object.

    A field or array element with a type mismatch becomes null without affecting the others.
    String fields accept any value. Documents that match the schema are parsed only once.
    """
    schema = StructType.fromDDL(schema_ddl)
    envelope = concat(lit('{"values":['), text, lit(f'],"{_SENTINEL_KEY}":true}}'))

    def parse_envelope(value_type: DataType | None) -> Column:
        envelope_schema = (
            StructType().add(_SENTINEL_KEY, BooleanType()).add("misfit", StringType())
        )
        if value_type is not None:
            envelope_schema.add("values", ArrayType(value_type))
        return from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)

    def get_single_value(parsed: Column) -> Column:
        return when(
            parsed[_SENTINEL_KEY] & (size(parsed["values"]) == 1), parsed["values"][0]
        )

    per_element_fallback = when(
        parse_envelope(None)["misfit"].isNull(),
        bind(
            parse_envelope(_with_string_elements(schema)),
            lambda p: _parse_array_elements(get_single_value(p), schema),
        ),
    )
    return bind(
        parse_envelope(schema),
        lambda p: when(p["misfit"].isNull(), get_single_value(p)).otherwise(
            per_element_fallback
        ),
    )


def _with_string_elements(data_type: DataType) -> DataType:
    """Return ``data_type`` with array elements typed as strings, so they stay raw JSON."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_elements(f.dataType)) for f in data_type]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _parse_array_elements(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to ``data_type`` by parsing its raw JSON array elements."""
    if _with_string_elements(data_type) == data_type:
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: from_json(element, data_type.elementType)
        )
    fields = [
        _parse_array_elements(value[f.name], f.dataType).alias(f.name)
        for f in data_type
    ]
    return when(value.isNotNull(), struct(*fields))
