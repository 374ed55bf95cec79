"""What the Kafka transport asks of Spark's reader and writer, seen by a stand-in for both."""

from __future__ import annotations

import argparse

import pytest

from fleetlake.__main__ import _option, _parser
from fleetlake.sources.transport import KafkaTransport


class Recorder:
    """Takes the calls of a reader or writer and keeps what they set."""

    def __init__(self):
        self.source, self.settings, self.columns, self.done = None, {}, None, None

    @property
    def read(self):
        return self

    readStream = write = read

    def format(self, name):
        self.source = name
        return self

    def option(self, name, value):
        self.settings[name] = value
        return self

    def options(self, **values):
        self.settings |= values
        return self

    def select(self, *columns):
        self.columns = [c if isinstance(c, str) else c._jc.toString() for c in columns]
        return self

    def load(self):
        self.done = "load"
        return self

    def save(self):
        self.done = "save"


SECURITY = {"kafka.security.protocol": "SASL_SSL"}


def test_stream_subscribes_from_the_earliest_offset_with_a_limit():
    seen = KafkaTransport("broker:9092", SECURITY, max_offsets_per_trigger=500).read_stream(Recorder(), ["a", "b"])
    assert (seen.source, seen.done) == ("kafka", "load")
    assert seen.settings == SECURITY | {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b",
                                        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}


def test_batch_read_has_no_limit_and_stream_can_start_at_the_end():
    transport = KafkaTransport("broker:9092")
    assert transport.read(Recorder(), ["a"]).settings == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a", "startingOffsets": "earliest"}
    assert transport.read_stream(Recorder(), ["a"], starting="latest").settings["startingOffsets"] == "latest"


def test_publish_writes_topic_key_and_value(spark):
    seen = Recorder()
    KafkaTransport("broker:9092", SECURITY).publish(seen)
    assert (seen.source, seen.done) == ("kafka", "save")
    assert seen.settings == SECURITY | {"kafka.bootstrap.servers": "broker:9092"}
    assert [c.split(" AS ")[-1] for c in seen.columns] == ["topic", "key", "value"]


def test_command_line_passes_options_and_limit():
    args = _parser().parse_args(["ingest", "--bootstrap-servers", "b:1", "--lake", "l", "--max-messages", "9",
                                 "--kafka-option", "kafka.sasl.mechanism=PLAIN", "--kafka-option", "x=a=b"])
    assert (dict(args.kafka_option), args.max_messages) == ({"kafka.sasl.mechanism": "PLAIN", "x": "a=b"}, 9)
    with pytest.raises(argparse.ArgumentTypeError):
        _option("no value")
