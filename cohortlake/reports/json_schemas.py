"""Schema inference across all raw JSON Lines files, including nested fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_count,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortlake.functions.aggregates import sum_if
from cohortlake.functions.json_fields import (
    field_entries,
    json_type,
    object_fields,
    parse_objects,
)
from cohortlake.functions.values import parse_value, with_column_evaluated_once
from cohortlake.sources.scratch import materialize
from cohortlake.sources.source_files import RawTables, read_raw_tables

# A field's type is the first of these that covers all its non-null values, defaulting to 'string'.
FIELD_TYPES = {
    "object": ("object",),
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "boolean": ("boolean",),
    "array": ("array",),
}

_FLATTENED_VALUES_TYPE = (
    "array<struct<path: string, parents: array<string>, kind: string>>"
)


def _flatten_values(fields: Column, max_depth: Column) -> Column:
    """Flatten a JSON object breadth-first into the path, ancestor paths and type of each value."""

    def make_node(parents: Column, node_fields: Column) -> Column:
        return struct(parents.alias("parents"), node_fields.alias("fields"))

    def get_children(node: Column) -> Column:
        def parse_entry(entry: Column) -> Column:
            path = concat_ws(".", try_element_at(node.parents, lit(-1)), entry.key)
            is_integer = parse_value(entry.value, "bigint").isNotNull()
            kind = when(is_integer, "integer").otherwise(json_type(entry.value))
            value = struct(
                path.alias("path"), node.parents.alias("parents"), kind.alias("kind")
            )
            return struct(
                value.alias("value"), object_fields(entry.value).alias("fields")
            )

        return transform(field_entries(node.fields), parse_entry)

    def make_state(flattened: Column, pending_nodes: Column) -> Column:
        return struct(flattened.alias("found"), pending_nodes.alias("objects"))

    def expand_level(acc: Column, _: Column) -> Column:
        def advance_state(children: Column) -> Column:
            pending_nodes = transform(
                F.filter(children, lambda child: child.fields.isNotNull()),
                lambda child: make_node(
                    array_append(child.value.parents, child.value.path), child.fields
                ),
            )
            return make_state(concat(acc.found, children.value), pending_nodes)

        # Wrap the level in a single-element array so it is parsed once despite being used twice.
        level = array(flatten(transform(acc.objects, get_children)))
        is_done = size(acc.objects) == 0
        return when(is_done, acc).otherwise(transform(level, advance_state)[0])

    initial_state = make_state(
        array().cast(_FLATTENED_VALUES_TYPE),
        array(make_node(array().cast("array<string>"), fields)),
    )
    return aggregate(array_repeat(lit(0), max_depth), initial_state, expand_level).found


def _count_values(records_df: DataFrame) -> DataFrame:
    """Count values per file, path and JSON type.

    Keys containing dots can produce duplicate paths within a record; `is_first` flags the first
    non-null value per record and path.
    """
    records_df, record = parse_objects(records_df, "record_text")
    flattened = _flatten_values(record.fields, regexp_count("record_text", lit("[{]")))
    records_df = with_column_evaluated_once(
        records_df.where(record.is_complete), "found", flattened
    )

    non_null_paths = transform(
        "found", lambda value: when(value.kind != "null", value.path)
    )
    has_duplicates = size(array_distinct("found.path")) < size("found")
    records_df = with_column_evaluated_once(
        records_df, "filled", when(has_duplicates, non_null_paths)
    )
    values_df = records_df.select(
        "file_id", "filled", posexplode("found").alias("at", "value")
    )
    is_first = coalesce(
        array_position("filled", col("value.path")) == col("at") + 1,
        col("value.kind") != "null",
    )
    keys_df = values_df.select("file_id", "value.*", is_first.alias("is_first"))
    return keys_df.groupBy(*keys_df.columns).count()


def _infer_field_types(counts_df: DataFrame) -> DataFrame:
    non_null_count = sum_if(col("kind") != "null", "count")
    candidate_types = (
        when(
            (non_null_count > 0)
            & (sum_if(col("kind").isin(*json_types), "count") == non_null_count),
            name,
        )
        for name, json_types in FIELD_TYPES.items()
    )
    fields_df = counts_df.groupBy("file_id", "path").agg(
        coalesce(*candidate_types, lit("string")).alias("data_type"),
        sum_if(col("is_first"), "count").alias("filled_values"),
    )
    return fields_df.where(col("data_type") != "object")


def _select_leaf_fields(counts_df: DataFrame) -> DataFrame:
    """Return the non-object fields and their types, excluding those with a non-object ancestor."""
    ancestors_df = counts_df.select(
        "file_id", "parents", explode("parents").alias("path")
    )
    excluded_df = ancestors_df.join(
        _infer_field_types(counts_df), ["file_id", "path"], "semi"
    )
    return _infer_field_types(
        counts_df.join(excluded_df, ["file_id", "parents"], "anti")
    )


def infer_json_fields(source: RawTables, folder: str | None = None) -> DataFrame:
    """Return the dotted path, inferred type and non-null count of each leaf field per JSON file.

    A field that contains only objects is flattened into its child fields; one that mixes objects
    with other values is typed as string. Only counts per field and type are shuffled, never the
    values. The counts are materialized under `folder`, which must exist while the result is in use.
    """
    source = source.of_format("json")
    counts_df = materialize(_count_values(source.records), folder)
    leaf_fields_df = _select_leaf_fields(counts_df).join(source.manifest, "file_id")
    field_path = col("path").alias("field_path")
    return leaf_fields_df.select(
        "dataset", "file_name", field_path, "data_type", "filled_values"
    )


def json_schema_inference(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Infer the leaf fields and types of every raw JSON Lines file from all of its objects."""
    return infer_json_fields(read_raw_tables(spark, data_dir), folder)
