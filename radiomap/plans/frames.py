"""Jobs over raw tracker frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiomap.operators import frames as fr
from radiomap.sources.tables import read_table


def decode_tracker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame's eleven telemetry fields, decoded from its payload."""
    frames = read_table(spark, data_dir, "tracker_frames")
    return fr.decode_frames(frames.select("frame_id", "payload")).select("frame_id", *fr.TELEMETRY)


def frames_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal readings from decoded frames with complete metadata."""
    return fr.frames_to_readings(read_table(spark, data_dir, "tracker_frames"))


def frame_coverage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-area coverage grid built straight from tracker frames."""
    return fr.frame_coverage(frames_to_readings(spark, data_dir))
