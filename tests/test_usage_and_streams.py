"""Usage attribution, refresh laws and the restartable streams."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from semcat.operators import usage
from semcat.operators.attribution import match_full_names, spread_window, wildcard_index
from semcat.plans import stream_jobs as sj
from semcat.plans import usage_jobs as uj
from semcat.streaming.usage_stream import compact_usage_sink, read_usage_sink, start_usage_stream

LOG_SCHEMA = ("query_id string, start_time timestamp_ntz, end_time timestamp_ntz, user_name string, "
              "role_name string, query_text string, execution_status string, rows_produced bigint")
REG_SCHEMA = "view_catalog string, view_schema string, view_name string, version_id bigint, status string"


def _log(spark, rows):
    return spark.createDataFrame(
        [(q, dt.datetime.fromisoformat(t), None, u, "R", text, s, None) for q, t, u, text, s in rows], LOG_SCHEMA)


def _registry(spark):
    # made-up views: V_1 is a prefix of V_10; one view stored in lower case
    return spark.createDataFrame([("A", "B", "V_1", 1, "DEPLOYED"), ("A", "B", "V_10", 1, "DEPLOYED"),
                                  ("a", "b", "lower", 1, "DEPLOYED"), ("A", "B", "OLD", 1, "ARCHIVED")],
                                 REG_SCHEMA)


def test_attribution_prefixes_quotes_and_copies(spark):
    log = _log(spark, [
        ("q1", "2026-10-30 10:00:00", "u1", "select * from a.b.v_10 where x", "SUCCESS"),
        ("q2", "2026-10-30 11:00:00", "u2", 'select * from "A"."B"."V_1"', "FAIL"),
        ("q3", "2026-10-30 12:00:00", "u1", "from A.B.V_1, A.B.LOWER", None),
        ("q3", "2026-10-30 12:00:00", "u1", "from A.B.V_1, A.B.LOWER", None),
        ("q4", "2026-10-30 13:00:00", "u3", "use A.B.OLD", "SUCCESS"),
    ])
    got = {(r.query_id, r.view_fqn, r.whole_name) for r in usage.attribute_queries(log, _registry(spark)).collect()}
    assert got == {("q1", "A.B.V_10", True), ("q1", "A.B.V_1", False), ("q3", "A.B.V_1", True),
                   ("q3", "A.B.LOWER", True)}


def test_bare_name_match_treats_underscore_as_wildcard(spark):
    log = _log(spark, [
        ("q1", "2026-10-30 10:00:00", "u1", "select 1 from vX1", "SUCCESS"),
        ("q2", "2026-10-30 11:00:00", "u2", "select 1 from v_10", "SUCCESS"),
        ("q3", "2026-10-30 12:00:00", "u3", "nothing here", "SUCCESS"),
    ])
    got = usage.usage_by_name(log, _registry(spark), dt.datetime(2026, 10, 25), dt.datetime(2026, 11, 1))
    counts = {r.view_name: r.query_count for r in got.collect()}
    assert counts == {"V_1": 2, "V_10": 1}


def test_daily_usage_counts_and_window_bounds(spark):
    log = _log(spark, [
        ("q1", "2026-10-24 00:00:00", "u1", "A.B.V_10", "SUCCESS"),
        ("q2", "2026-10-23 23:59:59", "u1", "A.B.V_10", "SUCCESS"),
        ("q3", "2026-10-24 05:00:00", "u2", "A.B.V_10", "FAIL"),
        ("q4", "2026-10-24 06:00:00", "u2", "A.B.V_10", None),
        ("q5", "2026-11-01 00:00:00", "u3", "A.B.V_10", "SUCCESS"),
    ])
    rows = usage.daily_usage(log, _registry(spark), dt.datetime(2026, 10, 31, 23, 59, 59, 999999)).collect()
    v10 = [r for r in rows if r.view_name == "V_10"]
    assert len(v10) == 1
    r = v10[0]
    assert (r.query_date, r.query_count, r.unique_users, r.answered_count, r.unanswered_count) == \
        (dt.date(2026, 10, 24), 3, 2, 1, 1)


def test_refresh_is_idempotent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/query_log.parquet")
    reg = spark.read.parquet(f"{sf001}/view_registry.parquet")
    once = usage.refresh_usage(usage.empty_usage(spark), reg, log, uj.END_OF_LOG)
    twice = usage.refresh_usage(once, reg, log, uj.END_OF_LOG)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_upserts_and_is_idempotent(spark):
    schema = ("view_catalog string, view_schema string, view_name string, version_id bigint, query_date date, "
              "query_count bigint, unique_users bigint, answered_count bigint, unanswered_count bigint, "
              "avg_human_score double")
    d1, d2, d3 = dt.date(2026, 10, 1), dt.date(2026, 10, 2), dt.date(2026, 10, 3)
    existing = spark.createDataFrame([("A", "B", "V", None, d1, 5, 2, 4, 1, None),
                                      ("A", "B", "V", None, d2, 3, 1, 3, 0, None)], schema)
    fresh = spark.createDataFrame([("A", "B", "V", d2, 7, 4), ("A", "B", "V", d3, 1, 1)],
                                  "view_catalog string, view_schema string, view_name string, query_date date, "
                                  "query_count bigint, unique_users bigint")
    merged = usage.merge_usage(existing, fresh)
    got = {r.query_date: (r.query_count, r.unique_users, r.answered_count, r.unanswered_count)
           for r in merged.collect()}
    assert got == {d1: (5, 2, 4, 1), d2: (7, 4, 3, 0), d3: (1, 1, 0, 0)}
    again = usage.merge_usage(merged, fresh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_approximate_users_within_bound(spark, sf001):
    approx = {(r.view_name, r.query_date): (r.query_count, r.approx_users)
              for r in uj.approx_daily_unique_users(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/query_log.parquet")
    reg = spark.read.parquet(f"{sf001}/view_registry.parquet")
    exact = usage.as_usage_rows(usage.usage_counts(usage.attribute_queries(log, reg)), reg).collect()
    for r in exact:
        n, a = approx[(r.view_name, r.query_date)]
        assert n == r.query_count
        assert abs(a - r.unique_users) <= max(2, 0.05 * r.unique_users)


def _write_parts(table, target, parts, which):
    """Write the chosen slices of a stored table, in arrival order, as files of a landing folder."""
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size), f"{target}/part-{i:03d}.parquet")


def test_usage_stream_survives_restart_and_matches_batch(spark, sf0001, tmp_path):
    # the stored log is replayed as four arrival files; two arrive before a stop, two after
    src = str(tmp_path / "landing")
    log_pdf = pq.read_table(f"{sf0001}/query_log.parquet")
    _write_parts(log_pdf, src, 4, [0, 1])
    schema = spark.read.parquet(f"{sf0001}/query_log.parquet").schema
    reg = spark.read.parquet(f"{sf0001}/view_registry.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        start_usage_stream(stream, reg, sink, ckpt, lateness="10000 days").awaitTermination()

    run()
    _write_parts(log_pdf, src, 4, [2, 3])
    run()
    got = read_usage_sink(spark, sink)
    log = spark.read.parquet(f"{sf0001}/query_log.parquet")
    batch = usage.as_usage_rows(usage.usage_counts(usage.attribute_queries(log, reg)), reg)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_job_on_stored_log(spark, sf0001, tmp_path):
    got = sj.stream_daily_usage(spark, sf0001, str(tmp_path / "w"))
    compact = compact_usage_sink(spark, str(tmp_path / "w" / "sink"), str(tmp_path / "compact"))
    assert spark.read.parquet(compact).count() == got.count()
    log = spark.read.parquet(f"{sf0001}/query_log.parquet")
    reg = spark.read.parquet(f"{sf0001}/view_registry.parquet")
    batch = usage.as_usage_rows(usage.usage_counts(usage.attribute_queries(log, reg)), reg)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert got.filter(F.col("query_count") <= 0).count() == 0


def test_token_attribution_drops_prefix_matches(spark):
    log = _log(spark, [
        ("q1", "2026-10-30 10:00:00", "u1", "select * from a.b.v_10 where x", "SUCCESS"),
        ("q2", "2026-10-30 11:00:00", "u2", "join A.B.V_1 on x.B.V_1", "FAIL"),
        ("q3", "2026-10-30 12:00:00", "u1", "from XA.B.V_1", None),
    ])
    got = {(r.query_id, r.view_fqn) for r in usage.attribute_queries(log, _registry(spark), match="token").collect()}
    assert got == {("q1", "A.B.V_10"), ("q2", "A.B.V_1")}


def test_usage_stream_days_do_not_depend_on_session_zone(spark, sf0001, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sj.stream_daily_usage(spark, sf0001, str(tmp_path / "w"))
        log = spark.read.parquet(f"{sf0001}/query_log.parquet")
        reg = spark.read.parquet(f"{sf0001}/view_registry.parquet")
        batch = usage.as_usage_rows(usage.usage_counts(usage.attribute_queries(log, reg)), reg)
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_clock_parameters_do_not_depend_on_session_zone(spark, sf001):
    from semcat.plans import access_jobs as aj

    utc = sorted(map(tuple, uj.daily_usage(spark, sf001).collect()))
    expired_utc = sorted(map(tuple, aj.expire_requests(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(map(tuple, uj.daily_usage(spark, sf001).collect())) == utc
        assert sorted(map(tuple, aj.expire_requests(spark, sf001).collect())) == expired_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_with_unusual_characters_are_found(spark):
    """Quotes and blanks end a run of name characters unless a name holds them itself."""
    names = ["A.B.V_1", "A.B.V_10", "A.B.ÜBER SICHT", "A.B.X-Y"]
    texts = ["FROM A.B.V_10", "FROM XA.B.V_1,A.B.V_1", "(A.B.ÜBER SICHT)", "A.B.X-YZ A.B.X", '"A"."B"."V_1"', "", None,
             "FROM A.B.V_10"]
    log = spark.createDataFrame(list(enumerate(texts)), "q int, t string")
    found = match_full_names(log, spark.createDataFrame([(n,) for n in names], "view_fqn string"), "t", ["q"])
    assert {tuple(r) for r in found.collect()} == {
        (0, "A.B.V_1", False), (0, "A.B.V_10", True), (1, "A.B.V_1", True), (2, "A.B.ÜBER SICHT", True),
        (3, "A.B.X-Y", False), (7, "A.B.V_1", False), (7, "A.B.V_10", True)}


def test_ingestion_quarantines_future_and_missing_starts(spark, tmp_path):
    start = dt.datetime(2026, 10, 1, 8)
    rows = [("a", start), ("a", start), ("b", dt.datetime(2026, 11, 2)), ("b", dt.datetime(2026, 11, 2)), ("c", None)]
    log = spark.createDataFrame([(q, at, None, "u", "r", "t", None, None) for q, at in rows], uj.QUERY_LOG_SCHEMA)
    log.write.parquet(str(tmp_path / "query_log.parquet"))
    clean = uj.ingest_query_log(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(r.query_id, str(r.query_date)) for r in clean.collect()] == [("a", "2026-10-01")]
    late = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert {(r.query_id, r.reason) for r in late.collect()} == {("b", "FUTURE_START"), ("c", "NO_START")} and late.count() == 2


def test_window_in_one_file_is_searched_by_all_cores(spark, tmp_path):
    """A log in order of arrival holds its last days in its last file."""
    day, path = dt.datetime(2026, 9, 1), str(tmp_path / "log")
    for i in range(8):
        rows = [(f"{i}-{k}", str(day + dt.timedelta(days=7 * i)), f"u{k}", "select * from a.b.v_1", "SUCCESS") for k in range(400)]
        _log(spark, rows).coalesce(1).write.mode("append").parquet(path)
    window = usage.scan_query_log(spark.read.parquet(path), day + dt.timedelta(days=49))
    sizes = spread_window(window).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 400 and max(sizes) <= 100
    plan = usage.usage_by_name(spark.read.parquet(path), _registry(spark), day, day + dt.timedelta(days=60))._jdf.queryExecution()
    assert "MapInPandas" in (text := plan.optimizedPlan().toString()) and "Repartition" in text[text.index("MapInPandas"):]


def test_names_that_share_a_number_take_one_lookup():
    """Same-length names with the same rare part are looked up together, however many there are."""
    names = [f"{a}{b}{c}_77" for a in "ABCDEFGH" for b in "ABCDEFGH" for c in "ABCDEFGH"]
    automaton, free = wildcard_index(names, "_")
    assert not free and [len(shapes) for _, shapes in automaton.iter("from abc_77 where")] == [1]


def test_approximate_users_keep_only_the_users_seen(spark):
    """A view with three users a day has a sketch of three, not of full size."""
    log = _log(spark, [(f"q{i}", "2026-10-30 10:00:00", u, "from a.b.v_1", "SUCCESS") for i, u in enumerate(["a", "b", "c", "a", None])])
    found = usage.approx_daily_unique_users(log, _registry(spark))
    assert {(r.view_name, r.query_count, r.approx_users) for r in found.collect()} == {("V_1", 5, 3)}
    assert "approx_count_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
