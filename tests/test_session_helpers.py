"""Session sizing and the options of the outside connectors."""

from __future__ import annotations

from mallpulse.session import scale_conf
from mallpulse.sources.kafka import kafka_options


def test_scale_conf_sizes_partitions_from_input():
    conf = scale_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert scale_conf(1 << 20, 16)["spark.sql.shuffle.partitions"] == "32"


def test_topic_reader_fails_rather_than_skip_lost_offsets():
    options = kafka_options("broker:9092", "clicks", extra={"maxOffsetsPerTrigger": "5"})
    assert options["failOnDataLoss"] == "true" and options["subscribe"] == "clicks" and options["maxOffsetsPerTrigger"] == "5"
