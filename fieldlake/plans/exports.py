"""Jobs that process wide-format data logger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.conform import Clock
from fieldlake.operators.reshape import build_readings
from fieldlake.operators.trusted import (
    summarize_batch_overflows,
    downcast_valid_batches,
)
from fieldlake.sources.sensor_csv import write_readings


def write_downcast_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Write the exports that fit TRUSTED's types to a new directory, and report on every export."""
    downcast_df = downcast_valid_batches(exports, "export_id")
    downcast_df.write.parquet(output_dir)
    written_counts = (
        exports.sparkSession.read.schema(downcast_df.schema)
        .parquet(output_dir)
        .groupBy("export_id")
        .agg(F.count("*").alias("rows_written"))
    )
    report = summarize_batch_overflows(exports, "export_id").join(
        written_counts, "export_id", "left"
    )
    return report.fillna({"rows_written": 0})


def deliver_as_readings(exports: DataFrame, landing_dir: str, clock: Clock) -> None:
    """Convert exports to RAW rows and write them to ``landing_dir`` as CSV for sensor ingestion."""
    write_readings(build_readings(exports, clock), landing_dir)
