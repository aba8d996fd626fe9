"""Publish the warehouse in Spark's catalog, so that other sessions and tools can query it by name."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.plans.quiz_catalog import DIMENSIONS
from studylake.session import run_concurrently
from studylake.storage.warehouse import Warehouse

# Conventional abbreviations for the warehouse's detail, summary and application layers.
NAMESPACES = {"cleaned": "dwd", "wide": "dws", "reports": "ads"}
_WIDE_LABELS = {"member": "member_wide", "payment_history": "member_zipper_merge"} | {
    d: f"{d}_dim" for d in DIMENSIONS
}


def publish_warehouse(
    warehouse: Warehouse, prefix: str = ""
) -> dict[tuple[str, str], str]:
    """Register every stored table as ``<prefix><layer>.<label>``, and return those names keyed by layer and label.

    Publishing is idempotent and copies no data. Subsequent jobs keep the catalog entries up to date. Each warehouse
    needs its own prefix.
    """
    table_names, registrations = {}, []
    for namespace in NAMESPACES.values():
        warehouse.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {prefix}{namespace}")
    for (layer, name), table in warehouse.tables().items():
        label = (
            _WIDE_LABELS.get(name, name)
            if layer == "wide"
            else name.removeprefix("members_by_")
        )
        table_names[NAMESPACES[layer], label] = full_name = (
            f"{prefix}{NAMESPACES[layer]}.{label}"
        )
        registrations.append(partial(table.publish, full_name))
    run_concurrently(warehouse.spark, registrations)
    return table_names


def count_published_rows(
    spark: SparkSession, table_names: dict[tuple[str, str], str]
) -> DataFrame:
    """Count the rows per day and site in each published table, reading only through the catalog."""

    def read_partition_columns(layer: str, label: str) -> DataFrame:
        df = spark.table(table_names[layer, label])
        day = F.col("dt") if "dt" in df.columns else F.lit(None).cast("string")
        return df.select(
            *map(F.lit, (layer, label, table_names[layer, label])), day, "dn"
        )

    columns = ["layer", "label", "table_name", "dt", "dn"]
    combined_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(read_partition_columns, *key) for key in table_names]
        ),
    ).toDF(*columns)
    return combined_df.groupBy(*columns).agg(F.count("*").alias("row_count"))
