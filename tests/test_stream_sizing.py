"""Test the initial backlog size that determines a stream's number of state partitions."""

from roadloom.sources.dataset import Dataset
from roadloom.sources.storage import backlog_bytes
from tests.rows import at, deliver, point, reading, write_tables


def test_backlog_bytes_is_file_size_for_single_file_and_zero_for_non_file_source(
    spark, tmp_path
):
    stream_df = Dataset(
        spark, write_tables(tmp_path, flow_readings=[reading()])
    ).stream("flow_readings")
    assert (
        backlog_bytes(stream_df) == (tmp_path / "flow_readings.parquet").stat().st_size
    )
    assert backlog_bytes(spark.readStream.format("rate").load()) == 0
