"""What jobs write is read back: columns, untouched rows and readers of the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from semcat.operators import access, attribution
from semcat.plans import  usage_jobs
from semcat.session import expand_to_fixpoint
from semcat.streaming.usage_stream import read_usage_sink, start_usage_stream


@pytest.mark.parametrize("job", [usage_jobs.merge_usage_job, usage_jobs.refresh_usage_job])
def test_usage_table_is_written_once(spark, sf001, tmp_path, job):
    shown = job(spark, sf001, str(tmp_path / "u"))
    stored = spark.read.parquet(str(tmp_path / "u"))
    assert stored.count() == shown.count() == stored.select("view_catalog", "view_schema", "view_name", "query_date").distinct().count() > 0


def test_levels_have_no_limit(spark):
    seed = spark.createDataFrame([(0,)], "n int")
    step = lambda frontier, known, level: frontier.where("n < 70").select((F.col("n") + 1).alias("n"))
    assert expand_to_fixpoint(seed, step, "chain").count() == 71


def test_many_names_are_matched_in_several_passes(spark):
    log = spark.createDataFrame([(i, f"SELECT * FROM A.B.V_{i}") for i in range(40)], "q int, t string")
    names = spark.createDataFrame([(f"A.B.V_{i}", f"V_{i}") for i in range(40)], "view_fqn string, view_key string")
    for match, column in ((attribution.match_full_names, "view_fqn"), (attribution.match_bare_names, "view_key")):
        one, many = ({(r.q, r[column]) for r in match(log, names, "t", ["q"], n).collect()} for n in (1000, 7))
        assert one == many and len(one) >= 40


def test_masking_ignores_case_and_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("Ann", 1)], "c_name string, k int")
    assert access.mask_for_caller(df, "X", [], ["C_NAME"], []).first()["c_name"] != "Ann"
    with pytest.raises(ValueError):
        access.mask_for_caller(df, "X", [], ["c_nmae"], [])


def test_stream_keeps_rows_within_the_bound(spark, tmp_path):
    """A row just under eight days late, in a later file, still counts."""
    registry = spark.createDataFrame([("A", "B", "V", 1, "DEPLOYED", dt.datetime(2026, 1, 1))],
                                     "view_catalog string, view_schema string, view_name string, version_id long, status string, deployed_at timestamp_ntz")
    schema = "query_id string, start_time timestamp_ntz, end_time timestamp_ntz, user_name string, role_name string, query_text string, execution_status string, rows_produced long"
    times = [dt.datetime(2026, 9, 20, 23), dt.datetime(2026, 9, 21, 1), dt.datetime(2026, 9, 13, 2), dt.datetime(2026, 9, 21, 2)]
    for i, at in enumerate(times):
        spark.createDataFrame([(str(i), at, at, "u", "r", "select from a.b.v", "SUCCESS", 1)], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
    start_usage_stream(stream, registry, str(tmp_path / "sink"), str(tmp_path / "check")).awaitTermination()
    days = {str(r.query_date): r.query_count for r in read_usage_sink(spark, str(tmp_path / "sink")).collect()}
    assert days == {"2026-09-13": 1, "2026-09-20": 1, "2026-09-21": 2}
