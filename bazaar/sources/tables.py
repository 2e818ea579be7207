"""Warehouse tables on disk: one Parquet folder per table under a root.

Layout: ``<root>/<layer>/<table>`` for bronze, silver and gold, and
``<root>/audit/purge`` for the erasure audit, which is kept apart so that a
reset of the layers never loses it.

Parquet folders cannot be updated in place, so a table has SLOTS slots, its
folder and ``<table>.1`` and so on. :func:`replace_table` writes the new content
to the next slot, which holds the oldest version, then adds a small file to ``<table>.versions``;
how many there are tells readers which slot to read. A job that dies while it
writes changes nothing, a reader sees the whole old or the whole new version,
and reading never writes. The file may hold a note, such as the time up to
which the content is complete, which thus changes together with the content.
One job at a time may write a table.

Streams leave a folder of small files for each micro-batch.
:func:`merge_batches` puts them together in ``<table>.merged`` and lets the
stream go on in the next, empty slot. Merged rows aren't rewritten again, so the
cost follows what has arrived since, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar import schemas

AUDIT = ("audit", "purge")

# Versions of a table on disk: a report can go on reading one while this many less one follow.
SLOTS = 6

# Directory partitioning of the gold order facts by month, so date-bounded
# reports read only the folders they need. (The clickstream is left
# unpartitioned: per-day folders multiply files and commits, and row-group
# statistics on event_ts already skip other periods.) Writes go through a
# rebalance hint: adaptive execution then splits a hot partition value over
# several tasks instead of writing it from one.
PARTITIONING = {
    ("gold", "orders"): ["order_year", "order_month"],
    ("gold", "order_lines"): ["order_year", "order_month"],
}

# Bronze tables fed by the streams hold one partition per ingest batch (see
# ``bazaar.streaming.ingest``); every other writer of these tables keeps that
# layout so that streams, batch landing and erasure can share the folder.
BATCH_COL = "ingest_batch"
STREAM_FED = {("bronze", "orders"), ("bronze", "customer"), ("bronze", "clickstream")}


def partition_columns(layer: str, table: str) -> list[str]:
    if (layer, table) in STREAM_FED:
        return [BATCH_COL]
    return PARTITIONING.get((layer, table), [])


def stored_schema(layer: str, table: str) -> T.StructType:
    """The declared schema plus the batch column of stream-fed tables."""
    schema = schema_of(layer, table)
    if (layer, table) in STREAM_FED:
        return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.StringType())])
    return schema


def path_of(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def version(spark: SparkSession, path: str) -> int:
    """How often the table was replaced."""
    fs, p = _fs(spark, f"{path}.versions")
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def note(spark: SparkSession, root: str, layer: str, table: str) -> str:
    """What the last replacement noted beside the table's content; empty if nothing."""
    path = path_of(root, layer, table)
    return _noted(spark, path, version(spark, path))


def _noted(spark: SparkSession, path: str, number: int) -> str:
    if not number:
        return ""
    return "".join(r["value"] for r in spark.read.text(f"{path}.versions/{number:09d}").collect())  # one line


def _take_effect(spark: SparkSession, path: str, number: int, text: str) -> None:
    """Make version ``number``, already written, the one that readers see."""
    fs, mark = _fs(spark, f"{path}.versions/{number:09d}.part")
    with_text = fs.create(mark, True)
    with_text.write(bytearray(text.encode()))
    with_text.close()
    fs.rename(mark, _fs(spark, f"{path}.versions/{number:09d}")[1])


def slot(path: str, number: int) -> str:
    return f"{path}.{number % SLOTS}" if number % SLOTS else path


def current(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's content now."""
    return slot(path, version(spark, path))


def _writer(df: DataFrame, layer: str, table: str, mode: str, batch_tag: str | None = None):
    cols = partition_columns(layer, table)
    if (layer, table) in STREAM_FED and BATCH_COL not in df.columns:
        df = df.withColumn(BATCH_COL, F.lit(batch_tag or "initial"))
    if not cols:
        return df.write.mode(mode)
    return df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def create_layers(spark: SparkSession, root: str, reset: bool = False) -> DataFrame:
    """Create (or with ``reset`` empty) the layer tables and, if missing, the audit table.

    Returns one row per table: layer, table, path, columns.
    """
    rows = []
    for layer, tables in schemas.LAYERS.items():
        for name, schema in tables.items():
            path = path_of(root, layer, name)
            if not exists(spark, path):
                write_new_table(empty_table(spark, schema), root, layer, name)
            elif reset:
                replace_table(empty_table(spark, schema), root, layer, name, noted="")
            rows.append((layer, name, path, len(schema.fields)))
    audit_path = path_of(root, *AUDIT)
    if not exists(spark, audit_path):
        empty_table(spark, schemas.AUDIT_PURGE).write.mode("overwrite").parquet(audit_path)
    rows.append((AUDIT[0], AUDIT[1], audit_path, len(schemas.AUDIT_PURGE.fields)))
    return spark.createDataFrame(rows, "layer string, table string, path string, columns int")


def schema_of(layer: str, table: str) -> T.StructType:
    return schemas.KEPT_APART.get((layer, table)) or schemas.LAYERS[layer][table]


def read_stored(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A stored table as stored, including the batch column of stream-fed tables."""
    schema, path = stored_schema(layer, table), path_of(root, layer, table)
    rows = read_batches(spark, path, schema) if (layer, table) in STREAM_FED else spark.read.schema(schema).parquet(current(spark, path))
    return rows.select(*schema.fieldNames())


def _merged_batch(number: int) -> str:
    return f"m{number:09d}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream-fed table as stored: the batches in its slot and those merged since it was last replaced."""
    number = version(spark, path)
    recent = spark.read.schema(schema).parquet(slot(path, number))
    replaced = _noted(spark, path, number)
    if not replaced:
        return recent
    seen = F.col(BATCH_COL).between(_merged_batch(int(replaced) + 1), _merged_batch(number))
    return recent.unionByName(spark.read.schema(schema).parquet(f"{path}.merged").filter(seen))


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, order_by: str, at_least: int = 2) -> bool:
    """Put a stream-fed table's micro-batches together in few files; tells whether it had ``at_least`` of them.

    ``schema`` includes the batch column. Files are cut by ``order_by``, so that
    their statistics still tell periods apart. Readers see all rows once at any
    moment: either in the batches or merged. A merge that broke off is invisible
    and overwritten by the next. No stream may be writing to the table
    meanwhile; a stream can merge its own table between two micro-batches.
    """
    number = version(spark, path)
    if not exists(spark, slot(path, number)):
        return False
    fs, folder = _fs(spark, slot(path, number))
    if sum(f.getPath().getName().startswith(f"{BATCH_COL}=") for f in fs.listStatus(folder)) < at_least:
        return False
    rows = spark.read.schema(schema).parquet(slot(path, number)).drop(BATCH_COL)
    rows.repartitionByRange(order_by).write.mode("overwrite").parquet(f"{path}.merged/{BATCH_COL}={_merged_batch(number + 1)}")
    empty_table(spark, schema).write.mode("overwrite").partitionBy(BATCH_COL).parquet(slot(path, number + 1))
    _take_effect(spark, path, number + 1, _noted(spark, path, number) or str(number))
    return True


def read_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A stored table with its declared schema, in declared column order (partition columns included)."""
    return read_stored(spark, root, layer, table).select(*schema_of(layer, table).fieldNames())


def write_new_table(df: DataFrame, root: str, layer: str, table: str) -> None:
    """Write a table that does not exist yet (or whose content ``df`` does not read)."""
    _writer(df, layer, table, "overwrite").parquet(current(df.sparkSession, path_of(root, layer, table)))


def write_one_file(df: DataFrame, path: str) -> None:
    """Write a few rows as a single Parquet file that appears under ``path`` only once it is whole."""
    spark = df.sparkSession
    folder, name = path.rsplit("/", 1)
    part = f"{folder}/_{name}"  # readers skip such names
    df.coalesce(1).write.mode("overwrite").parquet(part)
    fs, made = _fs(spark, part)
    (file,) = (f.getPath() for f in fs.listStatus(made) if f.getPath().getName().endswith(".parquet"))
    fs.rename(file, _fs(spark, path)[1])
    fs.delete(made, True)


def append_table(df: DataFrame, root: str, layer: str, table: str, batch_tag: str | None = None) -> None:
    """Append rows; rows for a stream-fed table go to the ``batch_tag`` partition."""
    _writer(df, layer, table, "append", batch_tag).parquet(current(df.sparkSession, path_of(root, layer, table)))


def replace_table(df: DataFrame, root: str, layer: str, table: str, noted: str | None = None, check=None) -> None:
    """Replace a table's content, even when ``df`` reads the table itself.

    ``check`` gets the written rows before they take effect; if it raises, the
    table stays as it was.

    ``noted`` is kept beside the new content (see :func:`note`); without it the
    last note stays.

    For a stream-fed table, ``df`` should come from :func:`read_stored` so that
    rows keep their ingest batch. It then holds the merged batches too, and the
    note, which tells where those begin, is emptied.
    """
    spark, path = df.sparkSession, path_of(root, layer, table)
    number = version(spark, path) + 1
    if (layer, table) in STREAM_FED:
        noted = ""
    text = note(spark, root, layer, table) if noted is None else noted
    _writer(df, layer, table, "overwrite").parquet(slot(path, number))
    if check is not None:
        check(spark.read.schema(stored_schema(layer, table)).parquet(slot(path, number)))
    _take_effect(spark, path, number, text)


def clear_superseded(spark: SparkSession, root: str, layer: str, table: str) -> None:
    """Empty all slots but the current one, so that no earlier version keeps what was erased."""
    path = path_of(root, layer, table)
    for number in range(SLOTS):
        old = slot(path, number)
        if old != current(spark, path) and exists(spark, old):
            _writer(empty_table(spark, stored_schema(layer, table)), layer, table, "overwrite").parquet(old)
    merged = f"{path}.merged"
    if exists(spark, merged) and not note(spark, root, layer, table):
        _writer(empty_table(spark, stored_schema(layer, table)), layer, table, "overwrite").parquet(merged)
