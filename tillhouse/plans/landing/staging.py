"""Raw staging of the files in a landing table, and validation of its testing drops."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tillhouse.concurrency import side_by_side
from tillhouse.functions.parsing import parse_id
from tillhouse.operators.deliveries import get_earliest_records
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.validation import (
    checked,
    build_reject_records,
    parse_id_columns,
)
from tillhouse.sources.csv_text import extract_entity_records, parse_files
from tillhouse.sources.entities import (
    CATEGORIES,
    ENTITIES,
    PRODUCTS,
    VALIDATED_ENTITIES,
    Entity,
)
from tillhouse.sources.load_types import LoadType
from tillhouse.sources.lookups import NO_CATEGORY
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import TableStore

LOADED = "LOADED"
SKIPPED = "SKIPPED"
ERROR = "ERROR"

FILE_LOG_TABLE = "staged_files"
FILE_LOG_SCHEMA = (
    "file_id bigint, drop_id bigint, load_type string, entity string, status string, "
    "rows_loaded bigint, problem string"
)
TESTING_REJECTS_TABLE = "testing_rejected_records"
LINEAGE_COLUMNS = ("file_id", "drop_id", "load_type")


def staged_schema(entity: Entity) -> str:
    """Return the DDL schema of an entity's raw table: lineage columns and raw string values."""
    columns_ddl = ", ".join(f"{name} string" for name in entity.columns)
    return f"file_id bigint, drop_id bigint, load_type string, record_no int, {columns_ddl}"


def parse_entity_files(files: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Parse the files whose name exactly matches one of `entities`, adding an `entity` column."""
    matching_files = files.filter(
        col("file_name").isin([entity.file_name for entity in entities])
    )
    return parse_files(
        matching_files.withColumn("entity", substring_index("file_name", ".", 1))
    )


def read_raw_records(
    files: DataFrame, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Read an entity's well-formed files as string records, with `file_id` and `record_no`."""
    return extract_entity_records(
        parse_entity_files(files, [entity]), entity, "file_id", *extra_columns
    )


def products_with_category(files: DataFrame) -> DataFrame:
    """Return product records with a category, its `origin`, and the raw record in `sent`."""
    product_files = parse_entity_files(files, [PRODUCTS]).withColumn(
        "has_names", array_contains("header", "category_name")
    )
    products = extract_entity_records(
        product_files, PRODUCTS, "file_id", "drop_id", "has_names"
    )
    products = products.withColumns(
        {"sent": struct(*PRODUCTS.columns), "listed_id": parse_id("category_id")}
    )
    categories = parse_id_columns(
        read_raw_records(files, CATEGORIES, "drop_id"), CATEGORIES
    )
    category_lookup = get_earliest_records(
        categories, "drop_id", "category_id", by="record_no"
    ).selectExpr("drop_id", "category_id AS listed_id", "category_name AS listed_name")
    has_names = col("has_names")
    category_name = when(has_names, col("category_name")).otherwise(col("listed_name"))
    origin = (
        when(category_name.isNull(), "DEFAULT")
        .when(has_names, "FILE")
        .otherwise("LOOKUP")
    )
    return (
        lookup(products, category_lookup, ["drop_id", "listed_id"])
        .withColumns(
            {
                "category_name": coalesce(category_name, lit(NO_CATEGORY)),
                "origin": origin,
            }
        )
        .drop("has_names", "listed_id", "listed_name")
    )


def _materialize_parsed_files(
    files: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Materialize `parse_entity_files` in one scan, partitioned by entity for partition pruning."""
    return materialize(parse_entity_files(files, entities), partition_by="entity")


def _select_entity_records(parsed_files: DataFrame, entity: Entity) -> DataFrame:
    return extract_entity_records(
        parsed_files.filter(col("entity") == entity.name), entity, *LINEAGE_COLUMNS
    )


def write_staged(
    files: DataFrame, write: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Pass every entity's raw records and the file log to `write`, and return the written log."""
    parsed_files = _materialize_parsed_files(files, ENTITIES)

    def write_records(entity: Entity) -> None:
        write(entity.staged_table, _select_entity_records(parsed_files, entity))

    with side_by_side(files.sparkSession) as submit:
        for entity in ENTITIES:
            submit(write_records, entity)
        file_log = parsed_files.select(
            *LINEAGE_COLUMNS,
            "entity",
            when(isnull("problem"), LOADED).otherwise(ERROR).alias("status"),
            size("records").cast("bigint").alias("rows_loaded"),
            "problem",
        )
        return write(FILE_LOG_TABLE, file_log)


def stage_files(store: TableStore, files: DataFrame) -> None:
    """Overwrite raw staging with the records of `files`. Malformed files are logged, not staged."""
    with scratch_scope(store.spark), store.update() as transaction:
        write_staged(files, transaction.replace)


def build_drop_report(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Report the load status per drop and entity, including missing files, with per-drop totals."""
    entity_names = lit([entity.name for entity in ENTITIES])
    expected_df = (
        files.select("drop_id").distinct().withColumn("entity", explode(entity_names))
    )
    rows_loaded = zeroifnull("rows_loaded")
    drop_window = Window.partitionBy("drop_id")
    return expected_df.join(file_log, ["drop_id", "entity"], "left").select(
        "drop_id",
        "entity",
        coalesce("status", lit(SKIPPED)).alias("status"),
        rows_loaded.alias("rows_loaded"),
        count_if(col("status") == LOADED)
        .over(drop_window)
        .cast("int")
        .alias("drop_tables"),
        F.sum(rows_loaded).over(drop_window).alias("drop_rows"),
    )


def validate_testing_drops(store: TableStore, files: DataFrame) -> DataFrame:
    """Store and return the records of testing drops that a real load would quarantine."""
    with scratch_scope(store.spark):
        parsed_files = _materialize_parsed_files(
            files.filter(col("load_type") == LoadType.TESTING), VALIDATED_ENTITIES
        )

        def get_rejected_records(entity: Entity) -> DataFrame:
            # Parse ids after validation so that the stored raw record keeps any malformed id.
            validated_df = parse_id_columns(
                checked(_select_entity_records(parsed_files, entity), entity), entity
            )
            return build_reject_records(
                validated_df, entity, "file_id", "record_no", "drop_id"
            )

        return store.write(
            TESTING_REJECTS_TABLE,
            union_all(map(get_rejected_records, VALIDATED_ENTITIES)),
        )
