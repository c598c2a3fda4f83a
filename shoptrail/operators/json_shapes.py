"""Profile the paths and types in JSON lines, and infer a merged schema that covers them all.

Each line is parsed into a VARIANT and reduced to its shape, the set of its fields. A feed has far
fewer shapes than lines, so lines are pre-aggregated by shape within each task, and everything else
is derived from the shapes.

A field is encoded as its kind followed by slash-prefixed path segments: a hex-encoded member name,
or ``*`` for array elements. Unlike dotted paths, this encoding is unambiguous.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shoptrail.functions.deep_json import MAX_SAFE_INTEGER, extract_line_fields
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, settings

# Keep the last value of a duplicate key. Plan and run ``parse_json_lines`` with these settings.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
MAX_TYPED_FIELDS = 2000
MAX_TYPED_DEPTH = 16

# Spark's parser is limited to 1,000 nesting levels or digits, so a shorter line it rejects is invalid.
_SAFE_PARSE_LENGTH = 1000
_JSON_TYPE_NAMES = {
    "BIGINT": "integer",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# The kinds that each column type stores losslessly. A long is an integer too large for a double.
_SCALAR_TYPES = (
    ({"string"}, StringType()),
    ({"boolean"}, BooleanType()),
    ({"integer", "long"}, LongType()),
    ({"integer", "number"}, DoubleType()),
)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add ``value``: ``line_text`` parsed as a VARIANT, or null unless it is exactly one JSON value."""
    # Spark ignores trailing content, so append a random sentinel to check the whole line was parsed.
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "line_text", F.lit(f',"{sentinel}"]'))
    )
    # The explode prevents Spark from re-parsing the line for every reference to the column.
    parsed_df = lines.withColumn(
        "value", F.explode(F.array(wrapped.try_cast("array<variant>")))
    )
    is_single_value = F.get("value", 1).try_cast("string") == sentinel
    return parsed_df.withColumn("value", F.when(is_single_value, F.get("value", 0)))


def count_shapes(lines: DataFrame) -> DataFrame:
    """Return ``fields, lines, first_line_id, last_line_id, unparsed_text`` for each line shape.

    A Python fallback parses only the distinct long lines that Spark's parser rejects, since they
    may still be valid. Those keep their text in ``unparsed_text``.
    """
    value = F.col("value")
    needs_fallback = value.isNull() & (F.length("line_text") > _SAFE_PARSE_LENGTH)
    with settings(lines.sparkSession, VARIANT_SETTINGS):
        grouped_by_shape = parse_json_lines(lines).groupBy(
            F.when(value.isNull(), F.array(F.lit("invalid")))
            .otherwise(_extract_fields())
            .alias("fields"),
            F.when(needs_fallback, F.make_valid_utf8("line_text")).alias(
                "unparsed_text"
            ),
        )
        shape_counts = materialize(
            grouped_by_shape.agg(
                F.count("*").alias("lines"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
            )
        )

    def extract_batch_fields(texts: pa.Array) -> pa.Array:
        fields = [text and extract_line_fields(text) for text in texts.to_pylist()]
        return pa.array(fields, pa.list_(pa.string()))

    fallback_fields = F.arrow_udf(extract_batch_fields, "array<string>")(
        "unparsed_text"
    )
    return materialize(
        shape_counts.withColumn("fields", F.coalesce(fallback_fields, "fields"))
    )


def build_path_report(shapes: DataFrame) -> DataFrame:
    """Return the line count and the first and last line ids for each ``path`` and ``json_type``.

    Paths look like ``$.client.tags[]``. A line that is not exactly one JSON value is reported with
    path ``$`` and type ``invalid``.
    """

    def format_segment(segment: Column) -> Column:
        member = F.concat(F.lit("."), F.unhex(segment).cast("string"))
        return F.when(segment == "*", "[]").otherwise(member)

    def format_field(field: Column) -> Column:
        json_type = F.replace(
            F.substring_index(field, "/", 1), F.lit("long"), F.lit("integer")
        )
        segments = F.transform(
            F.regexp_extract_all(field, F.lit("/([^/]*)")), format_segment
        )
        return F.concat(json_type, F.lit(" $"), F.array_join(segments, ""))

    # Deduplicate so a line counts once: "a.b" and "b" nested in "a" format to the same path.
    fields_df = shapes.withColumn(
        "field", F.explode(F.array_distinct(F.transform("fields", format_field)))
    )
    json_type, path = (F.split("field", " ", 2)[index] for index in (0, 1))
    return aggregate_line_counts(
        fields_df, path.alias("path"), json_type.alias("json_type")
    )


def aggregate_line_counts(shapes: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the total ``lines`` and the first and last line ids for each group of shapes."""
    return shapes.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    )


def infer_merged_schema(
    shapes: DataFrame,
    reserved_names: Iterable[str] = (),
    max_fields: int = MAX_TYPED_FIELDS,
) -> StructType | VariantType:
    """Infer a schema that losslessly represents every line containing a JSON object.

    VARIANT is the fallback for mixed-type values, and for containers that are always empty, too
    deeply nested or have more members than remain of the ``max_fields`` budget. The budget goes to
    the most common containers first, and also limits the paths collected to the driver. Names that
    are empty, in ``reserved_names`` or differ only in case get a numeric suffix; every field stores
    its original name in the ``json_name`` metadata.
    """
    kind = F.substring_index("field", "/", 1)
    paths = materialize(
        shapes.filter(F.array_contains("fields", "object"))
        .select("lines", F.explode("fields").alias("field"))
        .groupBy(F.substr("field", F.length(kind) + 1).alias("path"))
        .agg(F.collect_set(kind).alias("kinds"), F.sum("lines").alias("lines"))
        .filter(F.regexp_count("path", F.lit("/")).between(1, MAX_TYPED_DEPTH))
        .withColumn("parent", F.regexp_replace("path", r"/[^/]*\z", ""))
    )
    parent_stats = paths.groupBy("parent").agg(
        F.count("*").alias("size"), F.max("lines").alias("use")
    )
    eligible_parents = materialize(parent_stats.filter(F.col("size") <= max_fields))
    candidate_paths = skew_join(paths, eligible_parents, HotKeys(paths, "parent"))
    children_by_parent = defaultdict(list)
    for row in candidate_paths.orderBy(
        F.desc("use"), "parent", F.desc("lines"), "path"
    ).take(max_fields):
        children_by_parent[row.parent].append(row)

    def infer_type(path: str, kinds: set[str], used_names: set[str]) -> DataType:
        kinds, children = kinds - {"null"}, children_by_parent[path]
        has_all_children = children and len(children) == children[0].size
        if kinds == {"array"} and has_all_children:
            return ArrayType(
                infer_type(children[0].path, set(children[0].kinds), set())
            )
        if kinds == {"object"} and has_all_children:
            names = [
                bytes.fromhex(row.path.rpartition("/")[2]).decode() for row in children
            ]
            types = [infer_type(row.path, set(row.kinds), set()) for row in children]
            return StructType(
                [_build_struct_field(*field, used_names) for field in zip(names, types)]
            )
        return next(
            (
                dtype
                for supported_kinds, dtype in _SCALAR_TYPES
                if kinds <= supported_kinds
            ),
            VariantType(),
        )

    return infer_type("", {"object"}, set(reserved_names))


def cast_variant(value: Column, schema: DataType) -> Column:
    """Cast a VARIANT to a schema returned by ``infer_merged_schema``."""
    return value.cast(_with_json_names(schema)).cast(schema)


def widen_to_schema(value: Column, old_type: DataType, new_type: DataType) -> Column:
    """Convert a value from one ``infer_merged_schema`` result to another that covers more lines.

    Typed columns cannot distinguish a JSON null from a missing member, so both become missing when
    converted to a VARIANT.
    """
    match old_type, new_type:
        case _ if old_type == new_type:
            return value
        case VariantType(), _:
            return cast_variant(value, new_type)
        case _, VariantType():
            wrapped = F.parse_json(
                F.to_json(F.array(value.cast(_with_json_names(old_type))))
            )
            return F.when(value.isNotNull(), wrapped.cast("array<variant>")[0])
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: widen_to_schema(
                    item, old_type.elementType, new_type.elementType
                ),
            )
        case StructType(), StructType():
            old_fields = {field.metadata["json_name"]: field for field in old_type}
            members = []
            for field in new_type:
                member = F.lit(None).cast(field.dataType)
                if old_field := old_fields.get(field.metadata["json_name"]):
                    member = widen_to_schema(
                        value[old_field.name], old_field.dataType, field.dataType
                    )
                members.append(member.alias(field.name))
            return F.when(value.isNotNull(), F.struct(*members))
        case LongType(), DoubleType():
            return value.cast(new_type)
    # In the remaining cases the value was always null, and its old type was only a default.
    return F.lit(None).cast(new_type)


def _with_json_names(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_json_names(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f.metadata["json_name"], _with_json_names(f.dataType))
                for f in dtype
            ]
        )
    return dtype


def _build_struct_field(
    json_name: str, dtype: DataType, used_names: set[str]
) -> StructField:
    candidate_names = chain(
        [json_name], (f"{json_name}_{suffix}" for suffix in count(2))
    )
    name = next(
        name for name in candidate_names if name and name.lower() not in used_names
    )
    used_names.add(name.lower())
    return StructField(name, dtype, metadata={"json_name": json_name})


def _extract_fields() -> Column:
    """Extract the fields of ``value`` breadth-first. A line's bracket count bounds its depth."""

    def build_node(path: Column, value: Column) -> Column:
        members, elements = (
            value.try_cast(t) for t in ("map<string,variant>", "array<variant>")
        )
        columns = {
            "path": path,
            "value": value,
            "members": members,
            "elements": elements,
        }
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    def get_children(parent: Column) -> Column:
        def build_member_node(entry: Column) -> Column:
            return build_node(
                F.concat(parent["path"], F.lit("/"), F.hex(entry["key"])),
                entry["value"],
            )

        def build_element_node(value: Column) -> Column:
            return build_node(F.concat(parent["path"], F.lit("/*")), value)

        members = F.transform(F.map_entries(parent["members"]), build_member_node)
        return F.coalesce(
            members, F.transform(parent["elements"], build_element_node), F.array()
        )

    def encode_field(node: Column) -> Column:
        type_names = F.create_map(*map(F.lit, chain(*_JSON_TYPE_NAMES.items())))
        scalar_kind = type_names[
            F.coalesce(F.schema_of_variant(node["value"]), F.lit("VOID"))
        ]
        exceeds_safe_range = (
            ~node["value"]
            .try_cast("bigint")
            .between(-MAX_SAFE_INTEGER, MAX_SAFE_INTEGER)
        )
        kind = (
            F.when(node["members"].isNotNull(), "object")
            .when(node["elements"].isNotNull(), "array")
            .when((scalar_kind == "integer") & exceeds_safe_range, "long")
            .otherwise(F.coalesce(scalar_kind, F.lit("number")))
        )
        return F.concat(kind, node["path"])

    def visit_level(state: Column, _: Column) -> Column:
        fields = F.concat(
            state["found"], F.array_distinct(F.transform(state["level"], encode_field))
        )
        next_level = F.flatten(F.transform(state["level"], get_children))
        next_state = F.struct(fields.alias("found"), next_level.alias("level"))
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    depths = F.sequence(F.lit(0), F.regexp_count("line_text", F.lit(r"[\[{]")))
    root_level = F.array(build_node(F.lit(""), F.col("value")))
    initial_state = F.struct(
        F.array().cast("array<string>").alias("found"), root_level.alias("level")
    )
    return F.aggregate(depths, initial_state, visit_level, lambda state: state["found"])
