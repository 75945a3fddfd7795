"""Helpers for inspecting VARIANT values, for JSON whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from martwright.functions.columns import as_column, alias_columns
from martwright.functions.json_text import JSON_STRING, typed_literal

LIST, OBJECT = "list", "object"

# The Spark column type for each scalar type. "decimal" holds integers that exceed 64 bits.
COLUMN_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "decimal": "decimal(38,0)",
}

_SCALAR_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
}
_LONG_INTEGER_PATTERN = r"\ADECIMAL\((19|[23][0-9]),0\)"
_NUMBER_PATTERN = r"-?[0-9][-+.0-9eE]*"


def parse_variant(spark: SparkSession, text: Column | str) -> Column:
    """Parse a JSON string as a variant, or return null if invalid. Duplicate keys keep their last value.

    Spark only allows duplicate keys through a session config, which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return try_parse_json(text)


def members(node: Column | str) -> Column:
    """Cast a variant object to a map; return null for any other type."""
    return as_column(node).try_cast("map<string, variant>")


def entries(node: Column | str) -> Column:
    """Cast a variant list to an array; return null for any other type."""
    return as_column(node).try_cast("array<variant>")


def children(node: Column | str) -> Column:
    """Return a node's direct children as (``key``, ``value``) pairs; list entries have a null key."""
    list_children = transform(
        entries(node), lambda entry: struct(*alias_columns(key=lit(None), value=entry))
    )
    return coalesce(map_entries(members(node)), list_children)


def get_scalar_type(node: Column | str) -> Column:
    """Return the ``COLUMN_TYPES`` key for a scalar; null for a JSON null, an object or a list."""
    variant_type = regexp_replace(
        schema_of_variant(node), _LONG_INTEGER_PATTERN, "INTEGER"
    )
    type_map = typed_literal(
        _SCALAR_TYPES | {"INTEGER": "decimal"}, "map<string, string>"
    )
    return try_element_at(type_map, substring_index(variant_type, "(", 1))


def get_variant_type(node: Column | str) -> Column:
    """Return ``object``, ``list`` or the scalar type; null for a JSON null."""
    return (
        when(members(node).isNotNull(), OBJECT)
        .when(entries(node).isNotNull(), LIST)
        .otherwise(get_scalar_type(node))
    )


def get_scalar_value(node: Column | str, path: str, scalar_type: str) -> Column:
    """Return the value at a JSON path if its type matches, else null. A cast would coerce ``"12"`` to a number."""
    value = try_variant_get(node, path, "variant")
    return when(
        get_scalar_type(value) == scalar_type, value.try_cast(COLUMN_TYPES[scalar_type])
    )


def content_hash(variant_json: Column | str) -> Column:
    """Hash a variant's ``to_json`` output so that equal JSON values have equal hashes.

    That output has canonical key order and string escaping, but formats ``1e2`` and ``100``
    differently. Numbers are therefore normalised separately, by numeric value and significant digits.
    """

    def normalise_number(number: Column) -> Column:
        significant_digits = btrim(regexp_replace(number, "[-.]|[eE].*", ""), lit("0"))
        return concat_ws(" ", number.cast("double") + 0.0, significant_digits)

    numbers = array_remove(
        regexp_extract_all(variant_json, lit(f"{JSON_STRING}|({_NUMBER_PATTERN})")), ""
    )
    without_numbers = regexp_replace(
        variant_json, f"({JSON_STRING})|{_NUMBER_PATTERN}", "$1#"
    )
    return unhex(
        sha2(concat_ws(",", without_numbers, transform(numbers, normalise_number)), 256)
    )
