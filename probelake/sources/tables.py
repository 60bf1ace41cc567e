"""Reading source tables, writing managed tables, and the shared work folder.

Every reader passes an explicit schema. Writers cast to the table contract first,
partition by the contract's columns and report the rows they wrote, counted from
the footers of the new files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.sources import schemas

log = logging.getLogger("probelake")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table of ``data_dir`` with its contract schema."""
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the session's warehouse.

    Jobs write intermediate and output tables beneath it so that every executor
    can read them back, and ``DataFrame.checkpoint`` cuts lineage there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/probelake/{name}/{uuid.uuid4().hex}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols,
    mode: str = "append",
    fmt: str = "parquet",
    label: str = "rows",
) -> int:
    """Write ``df`` partitioned by ``partition_cols`` and return the rows written.

    The rebalance hint clusters rows by the partition columns, so each task
    writes few files, while adaptive execution still splits a partition value
    that holds a large share of the rows over several tasks. Rows are counted from
    the footers of the new files alone: rows to append are written to a folder of
    their own first and copied from there, so the table itself is never listed.
    """
    spark = df.sparkSession

    def write(rows: DataFrame, to: str, how: str) -> None:
        rows.hint("rebalance", *partition_cols).write.mode(how).format(fmt).partitionBy(*partition_cols).save(to)

    if mode == "append":
        new = fresh_location(spark, "to_append")
        df.write.format(fmt).save(new)
        added = spark.read.format(fmt).schema(df.schema).load(new)
        write(added, path, mode)
    else:
        write(df, path, mode)
        added = spark.read.format(fmt).schema(df.schema).load(path)
    rows = added.count()
    log.info("wrote %d %s to %s", rows, label, path)
    return rows


def append_wider(df: DataFrame, path: str, partition_cols, label: str = "rows") -> int:
    """Append rows to a stored Parquet table that lacks some of their columns, or has some that they lack.

    Files already stored stay as they are, and columns are matched by name, so
    readers of the older columns notice nothing. A column that both sides have must
    keep its type; otherwise nothing is written.
    """
    stored = {f.name: f.dataType for f in read_merged(df.sparkSession, path).schema.fields}
    # Partition columns live in folder names, which carry no types.
    changed = [f.name for f in df.schema.fields if f.name not in partition_cols and stored.get(f.name, f.dataType) != f.dataType]
    if changed:
        raise ValueError(f"these columns of {path} have other types than the rows to append: {', '.join(changed)}")
    return write_partitioned(df, path, partition_cols, label=label)


def union_wider(table: DataFrame, wider: DataFrame) -> DataFrame:
    """Rows of both frames over the union of their columns; a column missing on one side is NULL there."""
    return table.unionByName(wider, allowMissingColumns=True)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files carry different column sets, as the union of all of them."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_managed(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a managed table back with its contract schema and column order."""
    schema, _ = schemas.MANAGED_TABLES[table]
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def switch_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_cols, fmt: str = "parquet") -> None:
    """Point catalog table ``name`` at ``path`` (creating it if needed), so readers of the name see the new files.

    The previous location is left untouched; a rewrite never replaces files in place.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} "
            f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'"
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _ddl(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(cols)


def create_tables(spark: SparkSession, root: str, fmt: str = "parquet", prefix: str = "probelake_") -> DataFrame:
    """Create the four managed tables empty under ``root`` and register them in the catalog.

    Each location is emptied first (existing data is replaced), then the table
    is declared with its fixed schema, NOT NULL columns and partition columns,
    so readers get the schema from the catalog even before any file exists.
    Returns one row per table with its name, location and layout.
    """
    rows = []
    for name, (schema, parts) in schemas.MANAGED_TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).partitionBy(*parts).save(path)
        table = f"{prefix}{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({_ddl(schema)}) USING {fmt} "
            f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
        )
        required = [f.name for f in schema.fields if not f.nullable]
        rows.append((name, table, path, list(parts), len(schema.fields), required, schema.simpleString()))
    return spark.createDataFrame(
        rows,
        "table_name string, catalog_name string, location string, partition_columns array<string>, "
        "n_columns int, required_columns array<string>, schema string",
    )
