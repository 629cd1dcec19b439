"""CSV survey exports, stored one text line per row, parsed into readings.

An export table has one row per text line: ``(file_name, line_no, line)``.
Each file is a CSV document whose first line is its header; columns are
found by header name, so files with different column orders or extra columns
load side by side.  Parsing is done with column expressions only: a regular
expression splits each line into RFC 4180 fields, so lines are parsed where
they are stored and never gathered by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiomap.functions.values import strip_blanks, to_double, to_integral
from radiomap.session import saved

# The eight analysis columns a readings export must carry, by header name.
REQUIRED_COLUMNS = ("id", "gateway_id", "datarate", "snr", "rssi", "freq", "latitude", "longitude")

# One CSV field after its leading comma: optional blanks, then a quoted field
# (quotes doubled inside) or a run of characters up to the next comma.  The
# line is matched with a comma in front, so every match is non-empty.
CSV_FIELD = r',[ \t]*("(?:[^"]++|"")*+"|[^,]*)'


def drop_carriage_return(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def clean_line(c: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    t = drop_carriage_return(c)
    return F.when(t.startswith("\ufeff"), F.substring(t, F.lit(2), F.length(t))).otherwise(t)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, removing quotes and undoubling ``""``.

    Lines without a quote, the common case, take a plain ``split``.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted_csv_fields(line))


def quoted_csv_fields(line: Column) -> Column:
    """Split a CSV line that may hold quoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def header_positions(lines: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: the 1-based position of each required column, 0 if absent."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(csv_fields(clean_line(F.col("line"))), lambda h: F.trim(h)).alias("names")
    )
    return head.select(
        "file_name", *[F.array_position("names", name).cast("int").alias(f"pos_{name}") for name in required]
    )


# Each header is copied to this many parts, so that a large file is spread over as many tasks if the join shuffles.
SALTS = 64


def check_headers(positions: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail before any reading is produced if a file lacks a required column."""
    missing = F.concat_ws(",", *[F.when(F.col(f"pos_{n}") == 0, F.lit(n)) for n in required])
    bad = positions.select("file_name", missing.alias("missing")).where("missing <> ''").agg(
        F.min("file_name").alias("file_name"), F.min_by("missing", "file_name").alias("columns")
    ).first()
    if bad["file_name"] is not None:
        raise ValueError(f"export file {bad['file_name']!r} lacks required column(s): {bad['columns']}")


def join_headers(data: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach each line's header positions.

    A file can hold a large share of all lines, so its lines are dealt into
    :data:`SALTS` parts by line number, and every part meets a copy of the header.
    """
    headers = positions.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lines = data.withColumn("_salt", F.pmod(F.col("line_no"), F.lit(SALTS)))
    return lines.join(headers, ["file_name", "_salt"]).drop("_salt")


def load_export_readings(lines: DataFrame, required=REQUIRED_COLUMNS, check: bool = True) -> DataFrame:
    """Typed readings, one row per non-empty data line of every export file.

    Returns ``file_name, line_no, id BIGINT, gateway_id, datarate INT, snr INT,
    rssi INT, frequency DOUBLE (MHz, from freq), latitude, longitude``.
    """
    positions = saved(header_positions(lines, required), "export-headers")
    if check:
        check_headers(positions, required)
    # Lines are split and their fields trimmed before the header join.  The
    # split is produced by a one-row generator: the optimizer never pushes a
    # condition on a generator's output below it, so no later filter can
    # inline the split and run it a second time.
    split = F.struct(csv_fields(F.col("text")).alias("f"))
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", drop_carriage_return(F.col("line")).alias("text"))
        .where(F.col("text") != "")
        .select("file_name", "line_no", F.inline(F.array(split)))
    )
    joined = join_headers(data, positions)

    def field(name: str) -> Column:
        return strip_blanks(F.get(F.col("f"), F.col(f"pos_{name}") - 1))

    return joined.select(
        "file_name",
        "line_no",
        to_integral(field("id"), "bigint").alias("id"),
        F.nullif(field("gateway_id"), F.lit("NaN")).alias("gateway_id"),
        to_integral(field("datarate"), "int").alias("datarate"),
        to_integral(field("snr"), "int").alias("snr"),
        to_integral(field("rssi"), "int").alias("rssi"),
        to_double(field("freq")).alias("frequency"),
        to_double(field("latitude")).alias("latitude"),
        to_double(field("longitude")).alias("longitude"),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` as export lines ``(file_name, line_no, line)``.

    A large file is read by many tasks, a block each.  Blocks don't know how many lines lie before them, so the lines are first
    written with their block and their place in it; a small table of line counts then gives every block its offset.
    """
    # Names arrive in URL form, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        # Rises by one from line to line within a block.
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    lines = saved(lines, "export-lines")
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "export-blocks")
    number = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    return lines.join(offsets, ["_file", "_block"]).select("file_name", number.cast("int").alias("line_no"), "line")


def read_readings_csv(spark: SparkSession, path: str, required=REQUIRED_COLUMNS) -> DataFrame:
    """Typed readings from CSV export files on disk, found by header name."""
    return load_export_readings(read_csv_lines(spark, path), required)
