"""Tables that a run leaves behind, lookups over them, and settings from the command line."""

import contextlib
import glob
import io
import os

import pytest

from rsvpflow import __main__ as command_line
from rsvpflow.plans import lookups, serving
from tests.conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookups_over_the_tables_of_a_run(spark, scratch_dir):
    from rsvpflow.streaming.tables import log_to_tables
    folder = os.path.join(data_root(), "sf0.001")
    returned = log_to_tables(spark, folder, work=scratch_dir)
    tables, = glob.glob(f"{scratch_dir}/served-*")
    assert rows(returned) == rows(serving.merged_events(spark, folder))
    assert rows(spark.read.parquet(f"{tables}/cities_by_country")) == rows(serving.merged_cities(spark, folder))
    assert rows(spark.read.parquet(f"{tables}/groups_by_city")) == rows(serving.merged_groups(spark, folder))
    assert rows(spark.read.parquet(f"{tables}/events_by_group")) == rows(serving.events_by_group(spark, folder))
    event = returned.first().event_id
    for lookup, keys in [(lookups.all_countries, ()), (lookups.cities_in_country, ("us",)),
                         (lookups.event_details, (event,)), (lookups.groups_in_city, ()),
                         (lookups.events_of_group, ())]:
        assert rows(lookup(spark, folder, *keys, tables=tables)) == rows(lookup(spark, folder, *keys))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        lookups.event_details(spark, folder, event, tables=tables).explain("formatted")
    assert f"EqualTo(event_id,{event})" in plan.getvalue()


def test_options_reach_the_log_source(monkeypatch):
    class Stop(Exception):
        pass

    def read(spark, source, **settings):
        raise Stop(source, settings["fmt"], settings["options"])

    monkeypatch.setattr(command_line, "build_session", lambda *a, **k: None)
    monkeypatch.setattr("rsvpflow.sources.log.read_log_stream", read)
    with pytest.raises(Stop) as seen:
        command_line.main(["stream-archive", "events", "archive", "checkpoint", "--log-format", "kafka",
                           "--option", "kafka.bootstrap.servers=host:9092", "--option", "a=b=c"])
    assert seen.value.args == ("events", "kafka", {"kafka.bootstrap.servers": "host:9092", "a": "b=c"})
    with pytest.raises(SystemExit):
        command_line.main(["stream-archive", "events", "archive", "checkpoint", "--option", "novalue"])


def test_publish_command(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/feed")
    with open(f"{scratch_dir}/feed/a.txt", "w") as file:  # made-up lines
        file.write('{"rsvp_id": 1}\n\n{"rsvp_id": 2\n')
    command_line.main(["publish-feed", f"{scratch_dir}/feed", f"{scratch_dir}/log", f"{scratch_dir}/checkpoint",
                       "--quarantine", f"{scratch_dir}/refused", "--once"])
    assert [bytes(r.value) for r in spark.read.parquet(f"{scratch_dir}/log").collect()] == [b'{"rsvp_id": 1}']
    assert spark.read.parquet(f"{scratch_dir}/refused").count() == 1


def test_lookup_command_reads_the_maintained_tables(spark, scratch_dir, capsys):
    import json

    from rsvpflow.streaming.tables import ServingTables, prior_tables
    folder = os.path.join(data_root(), "sf0.001")
    ServingTables(spark, scratch_dir, prior_tables(spark, folder)).prepare()
    event = spark.read.parquet(f"{folder}/prior_events.parquet").first()
    capsys.readouterr()
    command_line.main(["lookup", scratch_dir, "event", event.event_id])
    answer = json.loads(capsys.readouterr().out)
    assert answer["event_name"] == event.event_name and answer["city"] == event.city
    with pytest.raises(ValueError):
        command_line.main(["lookup", scratch_dir, "cities"])


def test_a_large_snapshot_is_sorted_by_several_tasks(spark, scratch_dir):
    from rsvpflow.streaming.tables import SNAPSHOT_ROWS, write_snapshot
    table = spark.range(1_000_000).withColumnRenamed("id", "group_id")
    write_snapshot(table, ["group_id"], f"{scratch_dir}/snapshot")
    counts = spark.read.parquet(f"{scratch_dir}/snapshot").groupBy("_metadata.file_name").count().collect()
    assert sum(r["count"] for r in counts) == 1_000_000
    assert max(r["count"] for r in counts) < 2 * SNAPSHOT_ROWS
