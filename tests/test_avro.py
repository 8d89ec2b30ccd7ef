"""Compare the batched Avro codec with a scalar reference and the Java library bundled with Spark."""

import math
import random
import struct

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from roadloom.feeds.messages import (
    FEEDS,
    FLOW,
    INCIDENTS,
    decode_messages,
    encode_message_value,
    find_undecodable_messages,
)
from tests import plain_avro
from tests.comparison import assert_same_rows
from tests.rows import collect_dicts, message, reading, sighting, collect_tuples

BOUNDARY_VALUES = {
    "bigint": [0, -1, 63, 64, -65, 2**63 - 1, -(2**63)],
    "int": [0, 1, -64, 8191, 8192, 2**31 - 1, -(2**31)],
    "double": [0.0, -0.0, 1e-310, -31.25, math.inf],
    "float": [0.0, 0.5, struct.unpack("f", struct.pack("f", 0.95))[0], -math.inf],
    "boolean": [True, False],
    "string": ["", "a", "طريق 🚧", "\x00", "x" * 20_000],
}
TABLES = {FLOW.name: "flow_readings", INCIDENTS.name: "incident_sightings"}


def generate_boundary_records(feed, count=150):
    rng = random.Random(1)
    values_by_field = {
        field.name: BOUNDARY_VALUES[field.dataType.simpleString()]
        + [None] * field.nullable
        for field in feed.record
    }
    return [
        {name: rng.choice(values) for name, values in values_by_field.items()}
        for _ in range(count)
    ]


def encode_records(table, feed, records):
    df = table(TABLES[feed.name], [record | {"broker_time": 0} for record in records])
    return [
        row["value"]
        for row in collect_dicts(df.select(encode_message_value(feed).alias("value")))
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_boundary_records_match_reference_encoding_and_round_trip(
    table, configure, feed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    records = generate_boundary_records(feed)
    values = encode_records(table, feed, records)
    assert values == [plain_avro.frame(record, feed) for record in records]
    messages_df = table(
        "topic_messages",
        [message(feed.topic, offset, value) for offset, value in enumerate(values)],
    )
    assert collect_dicts(decode_messages(messages_df, feed, keep=[])) == records


@pytest.mark.parametrize(
    "feed, row", [(FLOW, reading()), (INCIDENTS, sighting())], ids=["flow", "incidents"]
)
def test_separates_corrupt_and_valid_messages(table, feed, row):
    # Simulate corruption by truncating at every length and injecting random bytes at every position.
    rng = random.Random(2)
    valid_value = plain_avro.frame(row, feed)
    values = [
        None,
        valid_value,
        valid_value + b"tail",
        b"\x00\xff\xff\xff\xff" + valid_value[5:],
    ]
    values += [valid_value[:size] for size in range(len(valid_value))]
    for position in range(len(valid_value)):
        for patch in (
            rng.randbytes(1),
            rng.randbytes(3),
            b"\xff" * 9 + b"\x01",
            b"\xff" * 9 + b"\x02",
            b"\x80" * 11,
        ):
            values.append(valid_value[:position] + patch + valid_value[position + 1 :])
    messages_df = table(
        "topic_messages",
        [message(feed.topic, offset, value) for offset, value in enumerate(values)],
    )
    reference_results = list(
        enumerate(plain_avro.decode_message(value, feed) for value in values)
    )

    expected_errors = [
        (offset, result)
        for offset, result in reference_results
        if isinstance(result, str)
    ]
    assert {reason for _, reason in expected_errors} == {
        "null_value",
        "short_frame",
        "bad_magic",
        "bad_body",
    }
    assert_same_rows(
        collect_tuples(
            find_undecodable_messages(messages_df, feed), "msg_offset", "reason"
        ),
        expected_errors,
    )
    expected_records = [
        (*result.values(), offset)
        for offset, result in reference_results
        if isinstance(result, dict)
    ]
    assert_same_rows(
        collect_tuples(decode_messages(messages_df, feed, keep=["msg_offset"])),
        expected_records,
    )


def test_decoder_handles_all_null_batch(table):
    messages_df = table("topic_messages", [message(FLOW.topic, 0, None)])
    assert collect_tuples(find_undecodable_messages(messages_df, FLOW), "reason") == [
        ("null_value",)
    ]


def test_encoder_rejects_null_in_required_field(table):
    df = table("flow_readings", [reading()]).withColumn("frc", F.lit(None))
    with pytest.raises(PythonException, match="frc must not be null"):
        df.select(encode_message_value(FLOW)).collect()
