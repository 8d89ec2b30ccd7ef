"""Tests for parsing, publishing, dead-letter handling and brokers. The malformed response bodies are synthetic."""

import json
from collections import Counter
from unittest.mock import MagicMock

import pytest

from roadloom.feeds import queries
from roadloom.feeds.dead_letters import parse_dead_letters, replay_dead_letters
from roadloom.feeds.messages import DEAD_LETTER_TOPIC, FEEDS, FLOW, INCIDENTS
from roadloom.feeds.publisher import publish_responses
from roadloom.feeds.responses import parse_flow_responses, parse_incident_responses
from roadloom.schemas import TOPIC_MESSAGE
from roadloom.sources.brokers import (
    KAFKA_SETTINGS_PREFIX,
    FolderBroker,
    KafkaBroker,
    kafka_options,
)
from tests import plain_avro
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_dicts,
    flow_response,
    incident_response,
    message,
    reading,
    sighting,
    read_rows,
    collect_tuples,
)


def segment(**fields):
    return {"flowSegmentData": fields}


def test_flow_responses_are_skipped_rejected_or_accepted(table):
    expected = {
        "{}": "skipped",
        '{"notice": 1}': None,
        '{"flowSegmentData": null}': None,
        '{"flowSegmentData": {"currentspeed": "other member", "currentSpeed": null}}': None,
        "": "malformed_body",
        "[{}]": "malformed_body",
        "{'flowSegmentData': {}}": "malformed_body",
        '{"flowSegmentData": {}} and more': "malformed_body",
        '{"flowSegmentData": {}}]': "malformed_body",
        '{"flowSegmentData": {}}, 0]': "malformed_body",
        '{"flowSegmentData": []}': "bad_value",
        '{"flowSegmentData": {"currentSpeed": "50"}}': "bad_value",
        '{"flowSegmentData": {"currentSpeed": 1e99}}': "bad_value",
        '{"flowSegmentData": {"coordinates": []}}': "bad_value",
        '{"flowSegmentData": {"coordinates": {"coordinate": [{"latitude": "north"}]}}}': "bad_value",
    }
    responses_df = table(
        "flow_responses", [flow_response(body, name=body) for body in expected]
    )
    actual = dict(
        collect_tuples(parse_flow_responses(responses_df), "msg_key", "reason")
    )
    assert {body: actual.get(body, "skipped") for body in expected} == expected


def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(
    table, configure
):
    def create_table_in_strict_session(name, row):
        configure({"spark.sql.variant.allowDuplicateKeys": "false"})
        return table(name, [row])

    unused_field = '"x": {"a": 1, "a": 2}'
    flow = flow_response(
        '{"flowSegmentData": {"currentSpeed": 1, "currentSpeed": 2}, %s}' % unused_field
    )
    incidents = incident_response(
        '{"incidents": [{"properties": {"delay": 3, "delay": 4}}], %s}' % unused_field
    )
    dead_letter = message(
        DEAD_LETTER_TOPIC,
        0,
        ('{"reason": "first", "reason": "last", %s}' % unused_field).encode(),
    )
    assert collect_tuples(
        parse_flow_responses(create_table_in_strict_session("flow_responses", flow)),
        "current_speed_kmh",
    ) == [(2,)]
    parsed_df = parse_incident_responses(
        create_table_in_strict_session("incident_responses", incidents)
    )
    assert collect_tuples(parsed_df, "delay_seconds", "reason") == [(4, None)]
    assert collect_tuples(
        parse_dead_letters(
            create_table_in_strict_session("topic_messages", dead_letter)
        ),
        "reason",
    ) == [("last",)]


def test_segment_position_is_middle_vertex(table):
    polylines = [
        [{"latitude": index, "longitude": -index} for index in range(size)]
        for size in range(5)
    ]
    responses = [
        flow_response(segment(coordinates={"coordinate": line}), name=str(len(line)))
        for line in polylines
    ]
    actual = collect_tuples(
        parse_flow_responses(table("flow_responses", responses)),
        "location_name",
        "segment_lat",
    )
    assert actual == [("0", None), ("1", 0.0), ("2", 1.0), ("3", 1.0), ("4", 2.0)]


def test_invalid_incident_consumes_its_index_without_affecting_others(table):
    incidents = [
        {
            "geometry": {"type": "Point", "coordinates": [31.2, 30.1]},
            "properties": {"iconCategory": 2, "length": 9.9},
        },
        {"properties": {"roadNumbers": ["A1", 2]}},
        "not an object",
        {"properties": {"length": 2**31 + 0.5}},
        {
            "geometry": "none",
            "properties": {"iconCategory": 12, "roadNumbers": ["A1", None, "B2"]},
        },
    ]
    parsed_df = parse_incident_responses(
        table("incident_responses", [incident_response(incidents)])
    )
    assert collect_tuples(parsed_df.filter("reason IS NOT NULL"), "msg_key") == [
        ("centre_1",),
        ("centre_3",),
    ]
    assert collect_tuples(
        parsed_df.filter("reason IS NULL"),
        "msg_key",
        "category",
        "length_meters",
        "road_numbers",
        "lat",
    ) == [
        ("centre_0", "Fog", 9, None, 30.1),
        ("centre_4", "Unknown", 0, "A1, B2", None),
    ]


def test_publish_appends_messages_and_dead_letter_replay_is_idempotent(
    spark, table, tmp_path
):
    responses = [flow_response(segment(currentSpeed=40))] * 9 + [
        flow_response("<html>"),
        flow_response(None, 503),
    ]
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for _ in range(2):
        publish_responses(table("flow_responses", responses), FLOW, broker)
    assert broker.read(FLOW.topic).count() == 18
    assert set(collect_tuples(broker.read(), "partition_no", "msg_offset")) == {
        (None, None)
    }
    for _ in range(2):
        assert (
            replay_dead_letters(broker.read(), broker, str(tmp_path / "ledger")).count()
            == 2
        )
    dead_letter, _ = collect_dicts(broker.read(DEAD_LETTER_TOPIC))
    payload = json.loads(dead_letter["msg_value"])
    assert dead_letter["msg_key"] == b"north_gate"
    assert (payload["reason"], payload["record"]["body"]) == (
        "malformed_body",
        "<html>",
    )
    assert payload["failed_at"].endswith("Z")


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "feed, normalize, publish",
    [
        (FLOW, queries.normalize_flow_responses, queries.publish_flow_feed),
        (
            INCIDENTS,
            queries.normalize_incident_responses,
            queries.publish_incident_feed,
        ),
    ],
    ids=["flow", "incidents"],
)
def test_each_record_is_published_once_with_its_message_key(
    spark, request, folder, feed, normalize, publish
):
    folder = request.getfixturevalue(folder)
    expected = [
        (
            feed.topic,
            record.get(
                "location_name", f"{record.get('bbox_name')}_{record.get('element_no')}"
            ),
            record["ingested_at"],
            plain_avro.frame(record, feed).hex().upper(),
        )
        for record in collect_dicts(normalize(spark, folder))
    ]
    assert_same_rows(collect_tuples(publish(spark, folder)), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_each_undecodable_message_is_quarantined_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feeds_by_topic = {feed.topic: feed for feed in FEEDS}
    corrupt_counts = Counter()
    for row in read_rows(folder, "topic_messages"):
        value = row["msg_value"]
        if row["topic"] in feeds_by_topic and isinstance(
            reason := plain_avro.decode_message(value, feeds_by_topic[row["topic"]]),
            str,
        ):
            size = None if value is None else len(value)
            corrupt_counts[
                row["topic"],
                row["partition_no"],
                row["msg_offset"],
                row["broker_time"],
                reason,
                size,
            ] += 1
    expected = [(*key, count) for key, count in corrupt_counts.items()]
    assert_same_rows(
        collect_tuples(queries.corrupt_message_quarantine(spark, folder)), expected
    )


def test_replay_republishes_only_valid_dead_letters_and_is_idempotent(
    spark, table, tmp_path
):
    flow = {name: reading()[name] for name in FLOW.record.names}
    incident = {
        name: value
        for name in INCIDENTS.record.names
        if (value := sighting()[name]) is not None
    }
    cases = [
        (flow | {"confidence": 1, "extra": []}, "republished", FLOW.topic),
        (incident, "republished", INCIDENTS.topic),
        (flow | {"current_speed_kmh": 41.5}, "invalid", FLOW.topic),
        (flow | {"ingested_at": 2**63}, "invalid", FLOW.topic),
        (flow | {"frc": None}, "invalid", FLOW.topic),
        (incident | {"lat": "30"}, "invalid", INCIDENTS.topic),
        ({"location_name": None}, "unreadable", None),
        ("text", "unreadable", None),
    ]
    dead_letters = [
        message(
            DEAD_LETTER_TOPIC,
            offset,
            json.dumps({"record": record}).encode(),
            msg_key=b"key %d" % offset,
        )
        for offset, (record, _, _) in enumerate(cases)
    ]
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for _ in range(2):
        ledger_df = replay_dead_letters(
            table("topic_messages", dead_letters * 2), broker, str(tmp_path / "ledger")
        )
        expected = [
            (offset, outcome, topic) for offset, (_, outcome, topic) in enumerate(cases)
        ]
        assert (
            collect_tuples(ledger_df, "msg_offset", "outcome", "target_topic")
            == expected
        )
        assert collect_tuples(broker.read(), "topic", "msg_key", "msg_value") == [
            (FLOW.topic, b"key 0", plain_avro.frame(flow, FLOW)),
            (INCIDENTS.topic, b"key 1", plain_avro.frame(incident, INCIDENTS)),
        ]


def test_replay_query_reports_outcome_for_every_dead_letter(
    spark, awkward_dir, empty_dir
):
    outcome_counts = Counter(
        collect_tuples(queries.dead_letter_replay(spark, awkward_dir), "outcome")
    )
    assert outcome_counts == {("republished",): 6, ("invalid",): 6, ("unreadable",): 11}
    assert queries.dead_letter_replay(spark, empty_dir).isEmpty()


def test_kafka_subscription_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    options, reader = {}, MagicMock()
    reader.format.return_value = reader
    reader.option.side_effect = (
        lambda key, value: options.update({key: value}) or reader
    )
    reader.options.side_effect = lambda **kwargs: options.update(kwargs) or reader
    schema = "key binary, value binary, topic string, partition int, offset long"
    schema += ", timestamp timestamp, timestampType int"
    reader.load.return_value = spark.createDataFrame([], schema)

    broker = KafkaBroker(
        MagicMock(readStream=reader), "broker.invalid:9092", max_rows_per_batch=1000
    )
    messages_df = broker.subscribe("a", "b")
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TOPIC_MESSAGE
    ]
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": False,
        "maxOffsetsPerTrigger": 1000,
    }


def test_kafka_client_options_are_read_from_session_config(spark, configure):
    configure({KAFKA_SETTINGS_PREFIX + "security.protocol": "SSL"})
    assert kafka_options(spark) == {"kafka.security.protocol": "SSL"}


def test_kafka_publish_writes_key_and_value_with_acks_all(spark):
    mock_df = MagicMock()
    KafkaBroker(
        spark, "broker.invalid:9092", options={"kafka.linger.ms": "100"}
    ).publish("a", mock_df)
    assert [str(column) for column in mock_df.select.call_args.args] == [
        "Column<'msg_key AS key'>",
        "Column<'msg_value AS value'>",
    ]
    mock_format = mock_df.select.return_value.write.format
    mock_format.assert_called_once_with("kafka")
    expected_options = {"topic": "a", "kafka.acks": "all", "kafka.linger.ms": "100"}
    assert (
        expected_options.items()
        <= mock_format.return_value.options.call_args.kwargs.items()
    )
