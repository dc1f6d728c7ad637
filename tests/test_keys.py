"""Every maintained table is unique on its key, on clean and odd data."""

import os

import pytest
from pyspark.sql import functions as F

from rsvpflow.plans import serving
from rsvpflow.streaming.tables import TABLES, ServingTables, prior_tables, start_tables_stream
from rsvpflow.sources.catalog import table_stream_path
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming.sinks import run_to_end
from tests.conftest import data_root

BATCH = {
    "cities_by_country": (serving.cities_by_country, ["country", "city"]),
    "events_by_id": (serving.events_by_id, ["event_id"]),
    "groups_by_city": (serving.groups_by_city, ["city", "group_id"]),
    "events_by_group": (serving.events_by_group, ["group_id", "event_id"]),
    "merge_cities": (serving.merged_cities, ["country", "city"]),
    "merge_groups": (serving.merged_groups, ["city", "group_id"]),
    "merged_events": (serving.merged_events, ["event_id"]),
}


def duplicated_keys(df, key):
    return df.groupBy(*key).count().where(F.col("count") > 1).count()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_tables_are_unique_on_their_key(spark, folder, name):
    fn, key = BATCH[name]
    assert duplicated_keys(fn(spark, folder), key) == 0


def test_streamed_tables_are_unique_on_their_key(spark, folder, scratch_dir):
    tables = ServingTables(spark, f"{scratch_dir}/tables", prior_tables(spark, folder))
    source = read_log_stream(spark, table_stream_path(folder, "rsvp_log"))
    run_to_end(start_tables_stream(source, tables, f"{scratch_dir}/ck"))
    for name, (key, _, _) in TABLES.items():
        assert duplicated_keys(tables.table(name), key) == 0, name
