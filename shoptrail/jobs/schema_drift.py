"""Profile a JSON Lines feed with an unknown or evolving schema, and detect schema drift."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from shoptrail import files
from shoptrail.functions.columns import quoted
from shoptrail.operators import json_shapes
from shoptrail.operators.ordered import scan_in_slices, preceding_sum
from shoptrail.runtime import materialize, scratch_scope, settings

# Reserved columns of the objects table, which do not come from the JSON.
LINE_ID = "line_id"
UNPARSED_TEXT = "unparsed_text"
# Fallback column for the whole record, used when there are too many fields for one column each.
RAW_VALUE_COLUMN = "value"

_EXTENSIONS = "extensions"


@dataclass(frozen=True)
class FeedProfile:
    """The report, schema and objects of one profiling run.

    For an incremental run, ``earlier`` holds the paths of previous runs, whose objects it includes.
    """

    spark: SparkSession
    path: str
    earlier: tuple[str, ...] = ()

    def report(self) -> DataFrame:
        """Return the ``lines`` count and first and last line per ``path`` and ``json_type``."""
        return self.spark.read.parquet(f"{self.path}/report")

    def schema(self) -> StructType:
        """Return the merged schema of all JSON object lines."""
        schema_json = files.read_text(self.spark, f"{self.path}/schema.json")
        return StructType.fromJson(json.loads(schema_json))

    def objects(self) -> DataFrame:
        """Return each object line's id and fields, or ``unparsed_text`` if Spark cannot parse it."""
        paths_by_schema = defaultdict(list)
        latest_schema = self.schema()
        for path in (self.path, *self.earlier):
            paths_by_schema[FeedProfile(self.spark, path).schema().json()].append(path)
        dfs = []
        for paths in paths_by_schema.values():
            df = self.spark.read.parquet(*[f"{path}/objects" for path in paths])
            dfs.append(
                _widen_schema(
                    df, FeedProfile(self.spark, paths[0]).schema(), latest_schema
                )
            )
        return reduce(DataFrame.unionByName, dfs)


def latest_profile(spark: SparkSession, output: str) -> FeedProfile | None:
    if not (base_path := files.latest_version(spark, output)):
        return None
    *earlier, path = base_path, *files.all_versions(spark, f"{base_path}/{_EXTENSIONS}")
    return FeedProfile(spark, path, tuple(earlier))


@scratch_scope()
def run(
    lines: DataFrame, output: str, max_fields: int = json_shapes.MAX_TYPED_FIELDS
) -> FeedProfile:
    """Profile ``line_id, line_text`` rows, atomically replacing the previous run's outputs.

    The feed is scanned twice, to count its shapes and to write the objects table. Its lines are
    not shuffled.
    """
    files.write_version(
        lines.sparkSession, output, partial(_write_profile, lines, None, max_fields)
    )
    return latest_profile(lines.sparkSession, output)


@scratch_scope()
def extend(
    lines: DataFrame, output: str, max_fields: int = json_shapes.MAX_TYPED_FIELDS
) -> FeedProfile:
    """Incrementally update a profile with the lines whose ids exceed its high-water mark.

    The report and schema match those of a full ``run``, but are computed from only the stored
    shapes and the new lines. Stored objects are not rewritten; their schema is widened on read.
    An interrupted call, or one without new lines, leaves the profile unchanged.
    """
    spark = lines.sparkSession
    if not (profile := latest_profile(spark, output)):
        return run(lines, output, max_fields)
    known = spark.read.parquet(f"{profile.path}/shapes")
    if (high_water_mark := known.agg(F.max("last_line_id")).first()[0]) is not None:
        lines = lines.filter(F.col("line_id") > high_water_mark)
    if not lines.isEmpty():
        extensions_dir = f"{files.latest_version(spark, output)}/{_EXTENSIONS}"
        files.write_version(
            spark, extensions_dir, partial(_write_profile, lines, known, max_fields)
        )
    return latest_profile(spark, output)


def detect_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows found in only one report, with ``change`` set to ``appeared`` or ``gone``."""

    def anti_join(left: DataFrame, right: DataFrame, change: str) -> DataFrame:
        return left.join(right, ["path", "json_type"], "anti").withColumn(
            "change", F.lit(change)
        )

    return anti_join(after, before, "appeared").union(anti_join(before, after, "gone"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, line_text``, numbered from 1 across files in name order.

    To avoid a global sort, each file split is offset by the number of lines that precede it.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in split_keys],
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    split_sizes = lines.groupBy(*split_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    offsets = materialize(
        scan_in_slices(split_sizes, [], split_keys, {"before": preceding_sum("size")})
    )
    with_offsets = lines.join(offsets, split_keys)
    return with_offsets.selectExpr("before + place - first + 1 AS line_id", "line_text")


def _write_profile(
    lines: DataFrame, known: DataFrame | None, max_fields: int, path: str
) -> None:
    """Write the objects in ``lines``, and a profile merging their shapes with ``known`` shapes."""
    spark = lines.sparkSession
    lines = lines.select("line_id", "line_text")
    shape_counts = json_shapes.count_shapes(lines)
    all_counts = (
        shape_counts
        if known is None
        else shape_counts.drop(UNPARSED_TEXT).unionByName(known)
    )
    json_shapes.aggregate_line_counts(all_counts, "fields").write.parquet(
        f"{path}/shapes"
    )
    shapes = spark.read.parquet(f"{path}/shapes")
    data_type = json_shapes.infer_merged_schema(
        shapes, (LINE_ID, UNPARSED_TEXT), max_fields
    )
    record = _as_struct(json_shapes.cast_variant(F.col("value"), data_type), data_type)
    too_deep = (
        shape_counts.filter(F.array_contains("fields", "object"))
        .select(UNPARSED_TEXT)
        .dropna()
    )
    unparsed = lines.toDF(LINE_ID, UNPARSED_TEXT).join(
        materialize(too_deep), UNPARSED_TEXT
    )
    with settings(spark, json_shapes.VARIANT_SETTINGS):
        variants = json_shapes.parse_json_lines(
            lines.filter(F.col("line_text").rlike(r"\A\s*\{"))
        )
        parsed = variants.filter("value IS NOT NULL").select(
            LINE_ID, F.inline(F.array(record))
        )
        parsed.unionByName(unparsed, allowMissingColumns=True).write.parquet(
            f"{path}/objects"
        )
    json_shapes.build_path_report(shapes).write.parquet(f"{path}/report")
    schema = (
        data_type
        if isinstance(data_type, StructType)
        else StructType().add(RAW_VALUE_COLUMN, data_type)
    )
    files.create_text(
        spark, f"{path}/schema.json", json.dumps(schema.jsonValue(), indent=2)
    )


def _as_struct(record: Column, data_type: DataType) -> Column:
    return (
        record
        if isinstance(data_type, StructType)
        else F.struct(record.alias(RAW_VALUE_COLUMN))
    )


def _widen_schema(
    objects: DataFrame, stored_schema: StructType, latest_schema: StructType
) -> DataFrame:
    if stored_schema == latest_schema:
        return objects
    old_type, new_type = (
        s if "json_name" in s[0].metadata else VariantType()
        for s in (stored_schema, latest_schema)
    )
    record = (
        F.struct(*map(quoted, stored_schema.names))
        if old_type == stored_schema
        else F.col(RAW_VALUE_COLUMN)
    )
    widened = _as_struct(
        json_shapes.widen_to_schema(record, old_type, new_type), new_type
    ).alias("row")
    return objects.select(LINE_ID, widened, UNPARSED_TEXT).select(
        LINE_ID, "row.*", UNPARSED_TEXT
    )
