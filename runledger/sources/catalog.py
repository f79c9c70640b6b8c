"""Catalog helpers for registering files as views, scanning tables, and writing whole tables or single partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from runledger.session import scoped_settings
from runledger.sources.files import rebalance_for_write, list_names
from runledger.sources.tables import TABLE_SUFFIX, read_table
from runledger.workspace import materialize

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Register the named tables in ``data_dir`` as temp views, or all of its tables if no names are given."""
    files = [] if names else list_names(spark, data_dir)
    table_names = [
        *names,
        *(
            file.removesuffix(TABLE_SUFFIX)
            for file in files
            if file.endswith(TABLE_SUFFIX)
        ),
    ]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return table_names


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by name, raising an error if it does not exist."""
    return spark.table(name)


def ensure_table(
    template_df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty Parquet table with the schema of ``template_df`` if the table does not exist."""
    columns_ddl = ", ".join(
        f"`{column}` {data_type}" for column, data_type in template_df.dtypes
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)})"
        if partition_by
        else ""
    )
    template_df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause}"
    )


def write_table(
    df: DataFrame, name: str, mode: str = "replace", partition_by: Sequence[str] = ()
) -> None:
    """Write to a Parquet catalog table, creating it if needed. Columns are matched by name.

    ``mode`` is one of:

    * ``replace``: overwrite the whole table. An existing table is replaced only after ``df`` is materialized
      in the workspace, so a failed computation leaves it intact and ``df`` may read from it.
    * ``append``: append ``df`` to the table.
    * ``overwrite_partitions``: overwrite the partitions present in ``df`` and keep all
      others. ``df`` may read from the target table.
    """
    if mode not in ("replace", "append", "overwrite_partitions"):
        raise ValueError(f"Unknown write mode: {mode!r}")
    if mode == "overwrite_partitions" and not partition_by:
        raise ValueError("overwrite_partitions needs the partition columns")
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(name)
    if table_exists and mode == "replace":
        df = materialize(df, "replacement")
    df = rebalance_for_write(df, partition_by)
    if mode == "replace" or not table_exists:
        df.write.saveAsTable(
            name, format="parquet", mode="overwrite", partitionBy=list(partition_by)
        )
        return
    table_cols = _validate_columns(df.columns, spark, name)
    if mode == "overwrite_partitions":
        # If the table is partitioned differently, the overwrite would replace rows outside the intended partitions.
        partition_cols = [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
        if not _same_names(partition_cols, partition_by):
            raise ValueError(
                f"Table {name} is partitioned by {partition_cols}, not {list(partition_by)}"
            )
    # insertInto matches columns by position and ignores the writer's partitionOverwriteMode option.
    with scoped_settings(spark, {_OVERWRITE_MODE: "dynamic"}):
        df.select(table_cols).write.insertInto(
            name, overwrite=mode == "overwrite_partitions"
        )


def replace_partition(df: DataFrame, name: str, partition: Mapping[str, str]) -> None:
    """Overwrite one static partition of an existing table with ``df``, even if ``df`` is empty."""
    spark = df.sparkSession
    _validate_columns([*df.columns, *partition], spark, name)
    sql_args = {
        f"value_{index}": value for index, value in enumerate(partition.values())
    }
    spec = ", ".join(
        f"`{column}` = :{marker}"
        for column, marker in zip(partition, sql_args, strict=True)
    )
    statement = f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) BY NAME SELECT * FROM {{rows}}"
    spark.sql(statement, args=sql_args, rows=df)


def _validate_columns(
    input_cols: Sequence[str], spark: SparkSession, name: str
) -> list[str]:
    table_cols = spark.table(name).columns
    if not _same_names(input_cols, table_cols):
        raise ValueError(
            f"Table {name} has the columns {table_cols}, not {list(input_cols)}"
        )
    return table_cols


def _same_names(left: Sequence[str], right: Sequence[str]) -> bool:
    return sorted(map(str.lower, left)) == sorted(map(str.lower, right))
