"""The readings store: date-partitioned Parquet with insert-if-absent appends.

Points are identified by a key (for ingested uplinks, the message's
``(partition, offset)``), never by time, so readings with equal times never
overwrite each other.  An append first removes the rows whose key is
already stored in the same date partitions; re-running a write, or retrying
a micro-batch after a failure, therefore adds nothing twice.

Whole dates can be replaced, by merged files or by recomputed rows. :func:`read_store` then reads what is valid.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiomap.functions.text import with_decimal_text
from radiomap.session import saved


#: Below a store: files that stand in for others, one folder per replacement, and the log that says which.
REPLACED = "_replaced"


def parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table under ``path``, or None when nothing has been written yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def file_id(path: Column | str) -> Column:
    """A data file's partition folder and name, which stay the same wherever the store lies."""
    return F.substring_index(path, "/", -2)


def store_parts(spark: SparkSession, path: str, schema: str | None = None) -> list[DataFrame]:
    """The stored rows as up to two tables: appended files, and files written by :func:`replace_dates`."""
    log = parquet_or_none(spark, f"{path}/{REPLACED}/log", "file string, replaced_by string, valid boolean")
    appended = parquet_or_none(spark, path, schema)
    if log is None:
        return [] if appended is None else [appended]
    # As many entries as files, which the driver lists for every read anyway.
    state: dict[str, bool] = {}
    for row in log.select("file", "valid").collect():
        state[row.file] = state.get(row.file, True) and row.valid
    base = f"{path}/{REPLACED}/data"
    parts = []
    for table, root in ((appended, path), (parquet_or_none(spark, base, schema), base)):
        name = lambda f: "/".join(f.split("/")[-2:])
        files = [f for f in (table.inputFiles() if table is not None else []) if state.get(name(f), root == path)]
        if files:
            reader = spark.read.schema(schema or table.drop("replacement").schema).option("basePath", root)
            parts.append(reader.parquet(*files).drop("replacement"))
    return parts


def read_store(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored rows, or None when nothing has been written yet."""
    parts = store_parts(spark, path, schema)
    return reduce(DataFrame.unionByName, parts) if parts else None


def replace_dates(df: DataFrame, path: str, dates: DataFrame, partition: str = "date") -> None:
    """Make ``df`` all that the store holds for ``dates``, a table of one column.

    The new files lie apart from the old ones and count only once the log names them, in one file that appears at once.  A run that
    stops before that has changed nothing and can be repeated; one that stops later is done.  Old files are kept, so running readers
    go on undisturbed.  They can be deleted once nobody reads them.  Only one replacement may run at a time.
    """
    spark = df.sparkSession
    replacement = uuid.uuid4().hex
    target = f"{path}/{REPLACED}/data"
    df.withColumn("replacement", F.lit(replacement)).write.mode("append").partitionBy("replacement", partition).parquet(target)
    commit(spark, path, replacement, dates, partition)


def commit(spark: SparkSession, path: str, replacement: str, dates: DataFrame, partition: str) -> None:
    """Log which files a replacement brings and which ones it takes the place of."""
    gone = [p.select(partition, file_id("_metadata.file_path").alias("file")).distinct() for p in store_parts(spark, path)]
    entries = [g.join(dates, partition, "left_semi").select("file", F.lit(False).alias("valid")) for g in gone]
    written = parquet_or_none(spark, f"{path}/{REPLACED}/data/replacement={replacement}")
    if written is not None:
        entries.append(written.select(file_id("_metadata.file_path").alias("file"), F.lit(True).alias("valid")).distinct())
    if entries:
        log = reduce(DataFrame.union, entries).withColumn("replaced_by", F.lit(replacement))
        log.coalesce(1).write.mode("append").parquet(f"{path}/{REPLACED}/log")


def files_by_date(spark: SparkSession, path: str, partition: str = "date") -> DataFrame:
    """Rows and data files of every date: ``date, n_rows, n_files``."""
    parts = [p.groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n")) for p in store_parts(spark, path)]
    return reduce(DataFrame.union, parts).groupBy(partition).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))


def merge_files(spark: SparkSession, path: str, keys: list[str], rows_per_file: int = 5_000_000, partition: str = "date") -> None:
    """Merge the small files of each date into as few as ``rows_per_file`` allows. Dates that would not gain are left alone."""
    needed = F.ceil(F.col("n_rows") / rows_per_file)
    crowded = saved(files_by_date(spark, path, partition).where(needed < F.col("n_files")).select(partition, needed.alias("_files")), "crowded-dates")
    total = crowded.agg(F.sum("_files")).first()[0]
    if not total:
        return
    # Files are numbered through all dates, in a table of one row per date.
    numbered = crowded.withColumn("_first", F.sum("_files").over(Window.orderBy(partition)) - F.col("_files"))
    rows = read_store(spark, path).join(numbered, partition)
    rows = rows.withColumn("_file", (F.col("_first") + F.pmod(F.xxhash64(*keys), F.col("_files"))).cast("int"))
    # Each file's rows meet in a task of their own; sorted, they let readers skip row groups by key.
    rows = rows.repartitionById(int(total), "_file").sortWithinPartitions(partition, *keys).drop("_file", "_files", "_first")
    replace_dates(rows, path, crowded.select(partition), partition)


MICROS_PER_DAY = 86_400_000_000


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    t = F.col(time) if isinstance(time, str) else time
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def with_date(df: DataFrame, time: str = "time", name: str = "date") -> DataFrame:
    """Add the UTC calendar date of ``time``, the store's partition column."""
    return df.withColumn(name, utc_date(time))


def append_new(df: DataFrame, path: str, keys: list[str], partition: str = "date") -> None:
    """Append the rows of ``df`` whose key is not yet stored under ``path``.

    Stored keys are read back only from the dates that ``df`` touches and only
    between its smallest and largest keys. Parquet skips files outside these
    bounds, so the cost follows the size of a batch rather than that of the store.
    """
    spark = df.sparkSession
    existing = read_store(spark, path)
    if existing is not None:
        dates, *bounds = df.agg(F.collect_set(partition), *[end(k) for k in keys for end in (F.min, F.max)]).first()
        if dates:
            stored = existing.where(F.col(partition).isin(dates))
            for key, low, high in zip(keys, bounds[::2], bounds[1::2]):
                stored = stored.where(F.col(key).between(low, high))
            df = df.join(stored.select(partition, *keys), [partition, *keys], "left_anti")
    df.write.mode("append").partitionBy(partition).parquet(path)


def line_protocol(readings: DataFrame, keys: list[str], measurement: str = "mem") -> DataFrame:
    """Each reading as one line of time-series line protocol.

    ``mem data_rate=7i,frequency=868.1,gateway_id="gw-01",id=42i,latitude=46.785,
    longitude=6.63,rssi=-95i,snr=-10i 1704067200000000000``: no tags, fields in
    name order, doubles as their shortest exact decimal, the time in
    nanoseconds.
    """
    texts = with_decimal_text(
        readings, {"_f": "frequency", "_la": "latitude", "_lo": "longitude"}
    )
    gw = F.regexp_replace(F.col("gateway_id"), r'(["\\])', r"\\$1")
    line = F.concat(
        F.lit(f"{measurement} data_rate="), F.col("datarate").cast("string"), F.lit("i,frequency="), F.col("_f"),
        F.lit(',gateway_id="'), gw, F.lit('",id='), F.col("id").cast("string"), F.lit("i,latitude="), F.col("_la"),
        F.lit(",longitude="), F.col("_lo"), F.lit(",rssi="), F.col("rssi").cast("string"), F.lit("i,snr="),
        F.col("snr").cast("string"), F.lit("i "), (F.unix_micros(F.col("time")) * 1000).cast("string"),
    )
    return texts.select(*keys, line.alias("line"))
