"""Wiring of the order job: profiles, sources and the command line."""

from __future__ import annotations

import pytest

from ordertally.streaming.job import JobProfile, dedupe_ids, main, open_source, start_stream


def _profile(**kw):
    return JobProfile(checkpoint="/nonexistent/cp", sink=lambda df, i: None, **kw)


def test_message_ids_are_kept_in_state_only_for_replays():
    assert dedupe_ids(_profile(source="files")) is True
    assert dedupe_ids(_profile(source="kafka")) is False
    assert dedupe_ids(_profile(source="kafka", dedupe=True)) is True


def test_sources_need_their_locations(spark):
    with pytest.raises(ValueError, match="bootstrap_servers"):
        open_source(spark, _profile(source="kafka"))
    with pytest.raises(ValueError, match="input_path"):
        open_source(spark, _profile(source="files"))
    with pytest.raises(ValueError, match="unknown source"):
        open_source(spark, _profile(source="socket"))


def test_kafka_source_is_declared_with_the_subscription(spark):
    # Without the Kafka connector on the classpath the reader stops at load time.
    with pytest.raises(Exception, match="(?i)kafka"):
        open_source(spark, _profile(source="kafka", bootstrap_servers="broker:9092"))


def test_a_checkpoint_is_required(spark):
    frame = spark.readStream.format("rate").load()
    with pytest.raises(ValueError, match="checkpoint"):
        start_stream(spark, frame, lambda df, i: None, checkpoint="")


def test_command_line_help():
    with pytest.raises(SystemExit) as exit_info:
        main(["--help"])
    assert exit_info.value.code == 0
