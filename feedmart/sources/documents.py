"""Parse raw JSON documents into typed rows.

A raw DataFrame has a raw_json column of string or variant type; its other columns are passed through.
Parsing dominates the cost of nearly every job, so callers specify the fields they need and each document is
parsed once with a pruned schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from feedmart.feeds import Feed, Field
from feedmart.functions.json_values import (
    FieldType,
    is_in_range,
    require_converted,
    parse_document,
    extract_primitive,
    cast_primitive,
)

ENTRIES_PATH = "data.stations"
# Path segment that denotes an array element.
_ELEMENT = "0"
# Field in which from_json stores the text of a document that does not match the schema.
_CORRUPT_RECORD_FIELD = Field("_irregular", "_irregular", FieldType.TEXT)
_PARSER_OPTIONS = (
    f"map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD.path}', "
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Matches a JSON member whose value may overflow a timestamp or a double.
_LARGE_NUMBER_PATTERN = r":\s*-?(\d{11}|[\d.]++[eE])"

# Pruned document schema: a leaf field, or the children of an object or array.
Tree = Field | dict[str, "Tree"]


def read_documents(
    raw: DataFrame, feed: Feed, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per raw row with the requested document fields.

    Missing values are null. Unconvertible values are also null, or fail the job if `strict` is set.
    """
    fields = [feed.field(name) for name in names]
    parsed = parse_documents(raw, feed, fields, strict)
    return parsed.select(
        *_get_metadata_columns(raw),
        *(extract_typed_field("document", field) for field in fields),
    )


def read_entries(
    raw: DataFrame, feed: Feed, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return one row per station entry with its entry_position and the requested entry or document fields.

    Documents with a missing, null or empty station list produce no rows.
    """
    fields = [feed.field(name) for name in names]
    parsed = parse_documents(raw, feed, fields, strict)
    entries = parsed.selectExpr(
        "*", f"posexplode(document.{ENTRIES_PATH}) AS (entry_position, entry)"
    )
    columns = (
        extract_typed_field(
            "entry" if field in feed.entry_fields else "document", field
        )
        for field in fields
    )
    return entries.select(*_get_metadata_columns(raw), "entry_position", *columns)


def parse_documents(
    raw: DataFrame, feed: Feed, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Replace raw_json with a nested `document` column holding each field's primitive value at its path.

    Text is parsed directly into primitive types, which handles 99% of documents. Those with a quoted number,
    an unexpected fraction or a mismatched structure fall back to variant parsing and per-value conversion.
    """
    tree = _build_field_tree(feed, fields)
    variant_schema = _build_sql_type(tree, lambda field: "variant")

    def from_variant(variant_sql: str) -> str:
        extracted_sql = f"try_variant_get({variant_sql}, '$', '{variant_schema}')"
        return f"transform(array({extracted_sql}), loose -> {_build_conversion_sql('loose', tree, strict)})"

    if _has_variant_payload(raw):
        document_sql = from_variant("raw_json")
    else:
        corrupt_record = f"plain.{_CORRUPT_RECORD_FIELD.path}"
        fallback_sql = from_variant(parse_document(corrupt_record))
        document_sql = f"transform(array({_build_from_json_sql(tree)}), plain -> if({corrupt_record} IS NULL, plain, {fallback_sql}[0]))"
    if strict:
        # Validate here so an out-of-range value fails the job even if that field is unused downstream.
        document_sql = f"filter({document_sql}, checked -> {_build_range_check_sql('checked', tree)})"
    # The explode blocks predicate pushdown. With a plain projection, the optimizer would inline the parsing
    # expression into every filter on a parsed field.
    return raw.selectExpr(
        *_get_metadata_columns(raw), f"explode({document_sql}) AS document"
    )


def extract_typed_field(root: str, field: Field) -> Column:
    """Extract a field from the parsed column `root` and cast it to its declared type."""
    value_sql = root
    for segment in field.path.split("."):
        value_sql = (
            f"get({value_sql}, {segment})"
            if segment == _ELEMENT
            else f"{value_sql}.`{segment}`"
        )
    return F.expr(f"{cast_primitive(value_sql, field.kind)} AS {field.name}")


def filter_suspect_documents(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return raw rows that may fail conversion: those with a schema mismatch or a very large number."""
    parsed_sql = _build_from_json_sql(
        _build_field_tree(feed, feed.document_fields + feed.entry_fields)
    )
    return as_text(raw).filter(
        f"{parsed_sql}.{_CORRUPT_RECORD_FIELD.path} IS NOT NULL OR raw_json RLIKE r'{_LARGE_NUMBER_PATTERN}'"
    )


def entry_count() -> Column:
    """Count the station entries in the variant raw_json, returning 0 if it has no station list."""
    entries = F.try_variant_get("raw_json", f"$.{ENTRIES_PATH}", "array<variant>")
    return F.coalesce(F.array_size(entries), F.lit(0)).cast("bigint")


def as_text(raw: DataFrame) -> DataFrame:
    """Convert raw_json to a string, which unlike a variant supports comparison and grouping."""
    return (
        raw.withColumn("raw_json", F.to_json("raw_json"))
        if _has_variant_payload(raw)
        else raw
    )


def as_variant(raw: DataFrame) -> DataFrame:
    """Convert raw_json to a variant. Malformed JSON becomes a null document."""
    return (
        raw
        if _has_variant_payload(raw)
        else raw.withColumn("raw_json", F.expr(parse_document("raw_json")))
    )


def _build_field_tree(feed: Feed, fields: Sequence[Field]) -> Tree:
    tree: dict[str, Tree] = {}
    for field in [*fields, _CORRUPT_RECORD_FIELD]:
        path = (
            f"{ENTRIES_PATH}.{_ELEMENT}.{field.path}"
            if field in feed.entry_fields
            else field.path
        )
        *parent_keys, leaf_key = path.split(".")
        subtree = tree
        for key in parent_keys:
            subtree = subtree.setdefault(key, {})
        subtree[leaf_key] = field
    return tree


def _build_from_json_sql(tree: Tree) -> str:
    return f"from_json(raw_json, '{_build_sql_type(tree, lambda field: field.kind.plain_type)}', {_PARSER_OPTIONS})"


def _build_sql_type(tree: Tree, get_field_type: Callable[[Field], str]) -> str:
    if isinstance(tree, Field):
        return get_field_type(tree)
    if _ELEMENT in tree:
        return f"array<{_build_sql_type(tree[_ELEMENT], get_field_type)}>"
    members = (
        f"`{key}`: {_build_sql_type(subtree, get_field_type)}"
        for key, subtree in tree.items()
    )
    return f"struct<{', '.join(members)}>"


def _build_conversion_sql(node: str, tree: Tree, strict: bool) -> str:
    """Build SQL that converts every field in the nested value `node` to its primitive type."""
    if isinstance(tree, Field):
        value = extract_primitive(node, tree.kind)
        return (
            require_converted(value, node, tree.name, tree.kind)
            if strict and tree.kind is not FieldType.TEXT
            else value
        )
    if _ELEMENT in tree:
        return f"transform({node}, element -> {_build_conversion_sql('element', tree[_ELEMENT], strict)})"
    members = (
        f"{_build_conversion_sql(f'{node}.`{key}`', subtree, strict)} AS `{key}`"
        for key, subtree in tree.items()
    )
    return f"struct({', '.join(members)})"


def _build_range_check_sql(node: str, tree: Tree) -> str:
    """Build a SQL predicate that raises on the first out-of-range float or timestamp in `node`, else is true."""
    if isinstance(tree, Field):
        if tree.kind not in (FieldType.FLOAT, FieldType.TIME):
            return "true"
        return f"({node} IS NULL OR {is_in_range(node, tree.kind)} OR {require_converted('NULL', node, tree.name, tree.kind)})"
    if _ELEMENT in tree:
        return f"({node} IS NULL OR forall({node}, element -> {_build_range_check_sql('element', tree[_ELEMENT])}))"
    return " AND ".join(
        _build_range_check_sql(f"{node}.`{key}`", subtree)
        for key, subtree in tree.items()
    )


def _has_variant_payload(raw: DataFrame) -> bool:
    return isinstance(raw.schema["raw_json"].dataType, VariantType)


def _get_metadata_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name != "raw_json"]
