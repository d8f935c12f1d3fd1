"""Streaming jobs: stopped and resumed runs equal one batch run."""

import os

from pyspark.sql import functions as F

from tideline.plans.orders import pair_orders
from tideline.sources.ingest import ORDER_DELIVERY, ORDER_ITEM, accepted_rows, parse_lines
from tideline.streaming import jobs


def _write_increment(spark, rows, schema, folder, index):
    path = os.path.join(folder, f"inc_{index:03d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def test_order_pairing_resumes_without_loss_or_repeat(spark, tmp_path):
    # Made-up order feeds; the arrival order is the seq column shared by both.
    items = [(1, "10,book,3.5"), (3, "11,pen,1"), (4, "10,lamp,2"), (7, "12,cup,x"),
             (9, "13,mug,2"), (12, "11,ink,4")]
    deliveries = [(2, "10,2026/11/23,1 Road"), (5, "10,2026/11/24,2 Road"),
                  (6, "11,noon,3 Road, Town"), (8, ""), (10, "13,late,4 Road"),
                  (10, "13,late,4 Road"), (11, "11,eve,5 Road")]
    cuts = [(0, 4), (4, 8), (8, 100)]
    root = str(tmp_path)
    for i, (lo, hi) in enumerate(cuts):
        _write_increment(spark, [r for r in items if lo <= r[0] < hi], "seq long, value string",
                         os.path.join(root, "items"), i)
        _write_increment(spark, [r for r in deliveries if lo <= r[0] < hi],
                         "seq long, value string", os.path.join(root, "deliveries"), i)
        jobs.run_order_pairing(spark, os.path.join(root, "items", "*"),
                               os.path.join(root, "deliveries", "*"),
                               os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "out", "pairs")).collect())
    it = accepted_rows(parse_lines(spark.createDataFrame(items, "seq long, value string"),
                                   ORDER_ITEM, keep=["seq"]),
                       ["seq", "order_id", "product_name", "price"])
    dl = accepted_rows(parse_lines(spark.createDataFrame(deliveries, "seq long, value string"),
                                   ORDER_DELIVERY, keep=["seq"]),
                       ["seq", "order_id", "time_stamp", "address"])
    want = sorted(tuple(r) for r in pair_orders(it, dl).collect())
    assert got == want
    assert [r[1] for r in got] == [r[1] for r in want] != []
    rejected = spark.read.parquet(os.path.join(root, "out", "quarantine")).count()
    assert rejected == 2


def test_batched_sink_keeps_partial_batch_across_restart(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, key long, value long"
    _write_increment(spark, [(1, 1, 3), (2, 1, 5), (3, 1, 7)], schema, root + "/in", 0)
    jobs.run_batched_sink(spark, root + "/in/*", root + "/out", root + "/ckpt")
    first = spark.read.parquet(root + "/out").collect()
    assert [[b.value for b in r.batch] for r in first] == [[3, 5]]
    _write_increment(spark, [(4, 1, 4)], schema, root + "/in", 1)
    jobs.run_batched_sink(spark, root + "/in/*", root + "/out", root + "/ckpt")
    rows = sorted((r.batch_no, [b.value for b in r.batch])
                  for r in spark.read.parquet(root + "/out").collect())
    assert rows == [(1, [3, 5]), (2, [7, 4])]


def test_keyed_folds_continue_from_state(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, key long, value long"
    _write_increment(spark, [(1, 1, 3), (2, 1, 5), (3, 2, 4), (4, 2, 2)], schema, root + "/in", 0)
    _write_increment(spark, [(5, 1, 7), (6, 2, 5), (7, 2, None), (8, 2, 5)], schema,
                     root + "/in2", 0)
    for sub in ("in", "in2"):
        jobs.run_running_sum(spark, f"{root}/{sub}/*", root + "/sum", root + "/ck_sum")
        jobs.run_count_window_avg(spark, f"{root}/{sub}/*", root + "/avg", root + "/ck_avg")
    sums = sorted((r.key, r.seq, r.total) for r in spark.read.parquet(root + "/sum").collect())
    assert sums == [(1, 1, 3), (1, 2, 8), (1, 5, 15), (2, 3, 4), (2, 4, 6), (2, 6, 11), (2, 8, 16)]
    avgs = sorted((r.key, r.group_no, r.avg) for r in spark.read.parquet(root + "/avg").collect())
    assert avgs == [(1, 1, 5.0), (2, 1, 11 / 3)]


def test_roster_upsert_and_line_stream(spark, tmp_path):
    root = str(tmp_path)
    schema = "line_no long, student_id int, name string, age int"
    incs = [[(0, 1, "A", 20), (1, 2, "B ", None)], [(2, 1, "", 21)], [(3, 3, "C", 30),
                                                                     (4, 2, "D", None)]]
    for i, rows in enumerate(incs):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_roster_upsert(spark, root + "/in/*", root + "/table", root + "/ckpt")
    table = jobs.read_roster(spark, root + "/table")
    assert sorted(tuple(r) for r in table.collect()) == [
        (1, "", 21, 2), (2, "D", None, 4), (3, "C", 30, 3)]

    lines_schema = "seq long, feed string, value string"
    for i, rows in enumerate([[(1, "feed_a", "a,b")], [(2, "feed_b", ""), (3, "feed_a", ",")]]):
        _write_increment(spark, rows, lines_schema, root + "/lines", i)
        jobs.run_line_stream(spark, root + "/lines/*", root + "/lines_out", root + "/ck_lines")
        jobs.run_word_count(spark, root + "/lines/*", root + "/wc", root + "/ck_wc")
    assert spark.read.parquet(root + "/lines_out").count() == 3
    wc = sorted(tuple(r) for r in jobs.latest_values(spark, root + "/wc", ["word"]).collect())
    assert wc == [("", 1), ("a", 1), ("b", 1)]


def test_hot_products_stream_emits_closed_windows(spark, tmp_path):
    root = str(tmp_path)
    schema = "line_id long, file_name string, value string"
    base = 1_800_000_000 - 1_800_000_000 % 3600
    first = [(0, "f", f"1,7,1,pv,{base + 10}"), (1, "f", f"2,7,1,pv,{base + 20}"),
             (2, "f", f"3,8,1,pv,{base + 30}"), (3, "f", "bad line")]
    _write_increment(spark, first, schema, root + "/in", 0)
    jobs.run_hot_products(spark, root + "/in/*", root + "/out", root + "/ckpt")
    # A later event moves the watermark past every window holding the first views.
    _write_increment(spark, [(4, "f", f"4,9,1,cart,{base + 3 * 3600}")], schema, root + "/in", 1)
    jobs.run_hot_products(spark, root + "/in/*", root + "/out", root + "/ckpt")
    _write_increment(spark, [(5, "f", f"4,9,1,cart,{base + 3 * 3600 + 1}")], schema,
                     root + "/in", 2)
    jobs.run_hot_products(spark, root + "/in/*", root + "/out", root + "/ckpt")
    ranked = spark.read.parquet(root + "/out/rankings")
    first_window = ranked.filter(F.col("window_end") == (base + 300) * 1000) \
        .orderBy("rank").collect()
    assert [(r.rank, r.product_id, r.views) for r in first_window] == [(1, 7, 2), (2, 8, 1)]
    assert ranked.select("window_end").distinct().count() == 12
    assert spark.read.parquet(root + "/out/quarantine").count() == 1


def test_filtered_word_count_stream_sends_stages_to_their_sinks(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, feed string, value string"
    _write_increment(spark, [(1, "feed_a", "hadoop,spark"), (2, "feed_a", "hive")], schema,
                     root + "/a", 0)
    _write_increment(spark, [(3, "feed_b", "spark,hadoop"), (4, "feed_b", "had,\r")], schema,
                     root + "/b", 0)
    rows = jobs.run_filtered_word_count(spark, [root + "/a/*", root + "/b/*"], root + "/out",
                                        root + "/ckpt")
    assert rows == {"merged": 4, "filtered": 2, "counts": 2}
    assert spark.read.parquet(root + "/out/merged").count() == 4
    assert spark.read.parquet(root + "/out/filtered").count() == 2
    counts = sorted(tuple(r) for r in jobs.latest_values(spark, root + "/out/counts", ["word"])
                    .collect())
    assert counts == [("hadoop", 2), ("spark", 2)]
    one = jobs.run_filtered_word_count(spark, [root + "/[ab]/*"], root + "/one", root + "/ckpt-one", names=["feed_b"])
    assert one == {"merged": 2, "filtered": 1, "counts": 2}


def test_late_data_report_counts_dropped_rows(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, timestamp long"
    batches = [[(1, 1)], [(2, 100)], [(3, 2)], [(4, 3)], [(5, 1000)]]
    dropped = 0
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        dropped += jobs.run_late_data_report(spark, root + "/in/*", root + "/out", root + "/ckpt")
    kept = sorted((int(r.window_start.timestamp()), r.kept)
                  for r in spark.read.parquet(root + "/out").collect())
    # Rows at times 2 and 3 arrive after the watermark passed their window;
    # the window at 1000 is still open, so its row is neither kept nor dropped.
    assert kept == [(0, 1), (100, 1)]
    assert dropped == 2
    assert sum(n for _, n in kept) + dropped + 1 == sum(len(b) for b in batches)


def _behavior_batches():
    # Made-up behaviour rows: (seq, user, product, category, behavior, time).
    return [
        [(1, 1, 10, 1, "cart", 1), (2, 1, 11, 1, "buy", 4), (3, 2, 12, 1, "cart", 2)],
        [(4, 1, 13, 1, "buy", 7), (5, 1, 14, 1, "cart", 12), (6, 3, 15, 1, "buy", 13)],
        [(7, 1, 16, 1, "buy", 18), (8, 2, 17, 1, "cart", 25)],
        [(9, 9, 1, 1, "pv", 500)],
        [(10, 9, 1, 1, "cart", 501), (11, 9, 1, 1, "buy", 502)],
    ]


def test_stream_window_and_interval_joins_equal_batch(spark, tmp_path):
    from tideline.operators.joins import interval_pairs, window_pairs

    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    for i, rows in enumerate(_behavior_batches()):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_window_join(spark, root + "/in/*", root + "/left", root + "/ck_left", how="left")
        jobs.run_interval_join(spark, root + "/in/*", root + "/interval", root + "/ck_interval")
        jobs.run_window_join(spark, root + "/in/*", root + "/sliding", root + "/ck_sliding",
                             slide="5 seconds")
    everything = spark.createDataFrame([r for b in _behavior_batches() for r in b], schema)
    carts = everything.filter("behavior = 'cart'").select("user_id", "seq", "product_id",
                                                          F.col("timestamp").alias("t"))
    buys = everything.filter("behavior = 'buy'").select("user_id", "seq", "product_id",
                                                        F.col("timestamp").alias("t"))
    # The last window (time 500) is still open, so only earlier windows are final.
    want_left = sorted((r.l_seq, r.r_seq) for r in
                       window_pairs(carts, buys, "user_id", "t", 10, how="left").collect()
                       if r.window_start < 500)
    got_left = sorted((r.cart_seq, r.buy_seq) for r in spark.read.parquet(root + "/left")
                      .filter(F.unix_seconds("window_start") < 500).collect())
    assert got_left == want_left == [(1, 2), (1, 4), (3, None), (5, 7), (8, None)]
    want_sliding = sorted((r.window_start, r.l_seq, r.r_seq) for r in
                          window_pairs(carts, buys, "user_id", "t", 10, 5).collect()
                          if r.window_start + 10 <= 490)
    got_sliding = sorted((int(r.window_start.timestamp()), r.cart_seq, r.buy_seq)
                         for r in spark.read.parquet(root + "/sliding").collect()
                         if int(r.window_start.timestamp()) + 10 <= 490)
    assert got_sliding == want_sliding and got_sliding
    want_interval = sorted((r.l_seq, r.r_seq) for r in
                           interval_pairs(carts, buys, "user_id", "t", -5, 5).collect())
    got_interval = sorted((r.cart_seq, r.buy_seq)
                          for r in spark.read.parquet(root + "/interval").collect())
    assert got_interval == want_interval


def test_hot_products_stream_equals_per_line_batch(spark, tmp_path):
    from tideline.plans.behavior import hot_products_late_aware
    from tideline.sources.ingest import BEHAVIOR, accepted_rows, parse_lines

    root = str(tmp_path)
    schema = "line_id long, file_name string, value string"
    base = 1_800_000_000 - 1_800_000_000 % 3600
    # Made-up lines; the fourth arrives after later events moved the watermark
    # past some of its windows, and the last one closes every earlier window.
    times = [100, 200, 900, 150, 4000, 30, 90_000]
    products = [7, 8, 7, 8, 9, 8, 1]
    lines = [(i, "f", f"1,{p},1,pv,{base + t}") for i, (p, t) in enumerate(zip(products, times))]
    for i, line in enumerate(lines):
        _write_increment(spark, [line], schema, root + "/in", i)
        jobs.run_hot_products(spark, root + "/in/*", root + "/out", root + "/ckpt")
    got = sorted((r.window_end, r.rank, r.product_id, r.views)
                 for r in spark.read.parquet(root + "/out/rankings").collect())
    parsed = parse_lines(spark.createDataFrame(lines, schema), BEHAVIOR, keep=["line_id"])
    accepted = accepted_rows(parsed, ["line_id", "user_id", "product_id", "category_id",
                                      "behavior", "timestamp"])
    closed_before = (base + 90_000 - 10) * 1000
    want = sorted((r.window_end, r.rank, r.product_id, r.views)
                  for r in hot_products_late_aware(accepted).collect()
                  if r.window_end <= closed_before)
    assert got == want


def test_more_keyed_folds_resume_from_state(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, key long, value long"
    _write_increment(spark, [(1, 1, 3), (2, 1, 5)], schema, root + "/in", 0)
    jobs.run_running_concat(spark, root + "/in/*", root + "/concat", root + "/ck_concat")
    _write_increment(spark, [(3, 1, 7), (4, 2, -4)], schema, root + "/in", 1)
    jobs.run_running_concat(spark, root + "/in/*", root + "/concat", root + "/ck_concat")
    got = sorted((r.seq, r.contains) for r in spark.read.parquet(root + "/concat").collect())
    assert got == [(1, "Contains：3"), (2, "Contains：3 and 5"), (3, "Contains：3 and 5 and 7"),
                   (4, "Contains：-4")]

    words = "seq long, feed string, value string"
    _write_increment(spark, [(1, "feed_a", "w,w"), (2, "feed_a", "w,x")], words, root + "/w", 0)
    jobs.run_count_trigger(spark, root + "/w/*", root + "/trig", root + "/ck_trig")
    _write_increment(spark, [(3, "feed_b", "w,w,w,w")], words, root + "/w", 1)
    jobs.run_count_trigger(spark, root + "/w/*", root + "/trig", root + "/ck_trig")
    got = sorted(tuple(r) for r in spark.read.parquet(root + "/trig").collect())
    assert got == [("w", 3), ("w", 6)]


def test_pair_join_stream_equals_batch(spark, tmp_path):
    from tideline.operators.pairing import pair_in_order

    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    # Made-up carts and buys of one user and product: C0 C1 B2 | B3 C4 B5.
    rows = [(0, 1, 5, 1, "cart", 0), (1, 1, 5, 1, "cart", 1), (2, 1, 5, 1, "buy", 2),
            (3, 1, 5, 1, "buy", 3), (4, 1, 5, 1, "cart", 4), (5, 1, 5, 1, "buy", 5),
            (6, 2, 5, 1, "buy", 6), (7, 2, None, 1, "cart", 7)]
    _write_increment(spark, rows[:3], schema, root + "/in", 0)
    jobs.run_pair_join(spark, root + "/in/*", root + "/out", root + "/ckpt")
    _write_increment(spark, rows[3:], schema, root + "/in", 1)
    jobs.run_pair_join(spark, root + "/in/*", root + "/out", root + "/ckpt")
    got = sorted((r.cart_seq, r.buy_seq) for r in spark.read.parquet(root + "/out").collect())
    assert got == [(1, 2), (4, 3)]
    df = spark.createDataFrame(rows, schema).filter("product_id IS NOT NULL") \
        .withColumn("p", F.col("seq"))
    batch = sorted((r.earlier, r.later) for r in
                   pair_in_order(df, ["user_id", "product_id"], "seq", "behavior", "p").collect())
    assert batch == [(1, 2), (3, 4)]


def _count_until_quiet(key, chunks, state):
    """Count a key's rows; emit the count once event time is 10 s past its last row."""
    import pandas as pd

    if state.hasTimedOut:
        count = state.get[0]
        state.remove()
        yield pd.DataFrame({"key": [key[0]], "rows": [count]})
        return
    count, last = state.get if state.exists else (0, 0)
    for chunk in chunks:
        count += len(chunk)
        last = max(last, int(chunk["ts"].max().timestamp() * 1000))
    state.update((count, last))
    state.setTimeoutTimestamp(last + 10_000)


def test_keyed_process_stream_fires_event_time_timers(spark, tmp_path):
    from pyspark.sql.streaming.state import GroupStateTimeout

    root = str(tmp_path)
    schema = "key string, t long"
    batches = [[("a", 1), ("a", 2)], [("b", 100)], [("c", 200)]]
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        stream = (jobs.read_stream(spark, root + "/in/*", schema)
                  .withColumn("ts", F.timestamp_seconds("t")).withWatermark("ts", "5 seconds"))
        out = jobs.keyed_process_stream(stream, ["key"], _count_until_quiet, "key string, rows long",
                                        "rows long, last long", GroupStateTimeout.EventTimeTimeout)
        jobs.run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", root + "/out"), root + "/ckpt")
    got = sorted(tuple(r) for r in spark.read.parquet(root + "/out").collect())
    assert got == [("a", 2), ("b", 1)]


def test_hot_products_per_line_stream_equals_batch_for_any_batching(spark, tmp_path):
    import random

    from tideline.plans.behavior import hot_products_late_aware
    from tideline.sources.ingest import BEHAVIOR, accepted_rows, parse_lines

    root = str(tmp_path)
    schema = "line_id long, file_name string, value string"
    base = 1_800_000_000 - 1_800_000_000 % 3600
    rnd = random.Random(3)
    # Made-up lines: mostly in time order, some late by minutes, a few rejected,
    # and a last line far ahead that closes every earlier window.
    lines, t = [], 0
    for i in range(40):
        t += rnd.randint(0, 120)
        late = rnd.randint(200, 900) if rnd.random() < 0.2 else 0
        behavior = rnd.choice(["pv", "pv", "pv", "cart"])
        value = f"1,{rnd.randint(1, 4)},1,{behavior},{base + t - late}"
        lines.append((i, "f", value if rnd.random() > 0.05 else "bad,line"))
    lines.append((40, "f", f"1,9,1,pv,{base + 100_000}"))
    start = 0
    while start < len(lines):
        size = rnd.randint(1, 9)
        _write_increment(spark, lines[start:start + size], schema, root + "/in", start)
        jobs.run_hot_products_per_line(spark, root + "/in/*", root + "/out", root + "/ckpt")
        start += size
    got = sorted((r.window_end, r.rank, r.product_id, r.views)
                 for r in spark.read.parquet(root + "/out/rankings").collect())
    parsed = parse_lines(spark.createDataFrame(lines, schema), BEHAVIOR, keep=["line_id"])
    accepted = accepted_rows(parsed, ["line_id", "user_id", "product_id", "category_id",
                                      "behavior", "timestamp"])
    closed_before = (base + 100_000 - 10) * 1000
    want = sorted((r.window_end, r.rank, r.product_id, r.views)
                  for r in hot_products_late_aware(accepted).collect()
                  if r.window_end <= closed_before)
    assert got == want and len(got) > 20


def test_upserted_totals_equal_batch(spark, tmp_path):
    root = str(tmp_path)
    values = "seq long, key long, value long"
    _write_increment(spark, [(1, 1, 3), (2, 2, None)], values, root + "/kv", 0)
    jobs.run_keyed_sum(spark, root + "/kv/*", root + "/sum", root + "/ck_sum")
    _write_increment(spark, [(3, 1, 4), (4, 3, -2)], values, root + "/kv", 1)
    jobs.run_keyed_sum(spark, root + "/kv/*", root + "/sum", root + "/ck_sum")
    got = sorted(tuple(r) for r in jobs.latest_values(spark, root + "/sum", ["key"]).collect())
    assert got == [(1, 7), (2, None), (3, -2)]

    rows = "seq long, user_id long, product_id long, category_id long, behavior string, " \
           "timestamp long"
    _write_increment(spark, [(1, 1, 7, 1, "pv", 1), (2, 1, 7, 1, "PV", 2)], rows, root + "/ub", 0)
    jobs.run_product_view_totals(spark, root + "/ub/*", root + "/views", root + "/ck_views")
    _write_increment(spark, [(3, 2, 7, 1, "pv", 3), (4, 2, None, 1, "pv", 4),
                             (5, 2, 8, 1, "pv", 5)], rows, root + "/ub", 1)
    jobs.run_product_view_totals(spark, root + "/ub/*", root + "/views", root + "/ck_views")
    got = sorted(tuple(r) for r in jobs.latest_values(spark, root + "/views", ["product_id"])
                 .collect())
    assert got == [(7, 2), (8, 1)]


def test_runs_keep_only_the_snapshots_they_may_need(spark, tmp_path):
    import os as _os

    root = str(tmp_path)
    schema = "seq long, key long, value long"
    for i in range(4):
        _write_increment(spark, [(i * 2, 1, i), (i * 2 + 1, 1, -i)], schema, root + "/in", i)
    # One file per micro-batch, so this single run makes four micro-batches.
    jobs.run_numbered_batches(spark, root + "/in/*", root + "/out", root + "/ckpt", max_files=1)
    pending = sorted(_os.listdir(root + "/out/state/pending"))
    assert len([p for p in pending if p.startswith("version=")]) <= 2
    assert spark.read.parquet(root + "/out/batches").count() == 4


def test_session_count_stream_equals_batch_for_closed_sessions(spark, tmp_path):
    from tideline.operators.sessions import sessions

    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    # Made-up activity: one user's times 0, 5, 11 (two sessions), another's 3 and 3.
    batches = [[(1, 1, 1, 1, "pv", 100), (2, 1, 1, 1, "pv", 105), (3, 2, 1, 1, "pv", 103)],
               [(4, 1, 1, 1, "cart", 111), (5, 2, 1, 1, "pv", 103)],
               [(6, 3, 1, 1, "pv", 1000)]]
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_session_count(spark, root + "/in/*", root + "/out", root + "/ckpt")
    got = sorted((r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()),
                  r.events) for r in spark.read.parquet(root + "/out").collect())
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    want = sorted((r.user_id, r.session_start, r.last + 5, r.events)
                  for r in sessions(everything, ["user_id"], "timestamp", 5).collect()
                  if r.last + 5 <= 1000 - 10)
    assert got == want == [(1, 100, 110, 2), (1, 111, 116, 1), (2, 103, 108, 2)]


def test_window_revenue_stream_equals_batch_for_closed_windows(spark, tmp_path):
    import datetime as dt

    from tideline.operators.windows import sliding, tumbling

    root = str(tmp_path)
    schema = "trade_no string, title string, money int, user_id int, create_time timestamp"

    def at(seconds):
        return dt.datetime(2026, 11, 23, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    # Made-up course orders; the last one is far ahead and closes every earlier window.
    batches = [[("a", "Spark", 10, 1, at(0)), ("b", "Spark ", 20, 2, at(4)),
                ("c", "Spark", 5, 1, at(5))],
               [("d", None, 7, 3, at(6)), ("e", "Flow", 1, 2, at(12)), ("f", "Spark", 2, 2, None)],
               [("g", "Flow", 3, 3, at(500))]]
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_window_revenue(spark, root + "/in/*", root + "/tumbling", root + "/ck_t")
        jobs.run_window_revenue(spark, root + "/in/*", root + "/sliding", root + "/ck_s",
                                size="10 seconds", slide="5 seconds")
    everything = spark.createDataFrame([r for b in batches for r in b], schema) \
        .filter("title IS NOT NULL AND create_time IS NOT NULL")
    closed = at(500 - 10).replace(tzinfo=None)
    for name, batch in (
            ("tumbling", tumbling(everything, "create_time", "5 seconds", ["title"],
                                  [F.sum(F.col("money").cast("long")).alias("revenue")])),
            ("sliding", sliding(everything, "create_time", "10 seconds", "5 seconds", ["title"],
                                {"revenue": F.col("money").cast("long")}))):
        got = sorted((r.title, r.window_start, r.revenue)
                     for r in spark.read.parquet(f"{root}/{name}").collect())
        want = sorted((r.title, r.window_start, r.revenue) for r in batch.collect()
                      if r.window_end <= closed)
        assert got == want and got


def test_batched_sink_keeps_large_values_exact_beside_nulls(spark, tmp_path):
    root = str(tmp_path)
    big = 2**62 + 1
    _write_increment(spark, [(1, 1, big), (2, 1, None), (3, 1, big - 2), (4, 1, 7)],
                     "seq long, key long, value long", root + "/in", 0)
    jobs.run_batched_sink(spark, root + "/in/*", root + "/out", root + "/ckpt")
    got = sorted((r.batch_no, [b.value for b in r.batch])
                 for r in spark.read.parquet(root + "/out").collect())
    assert got == [(1, [big, None]), (2, [big - 2, 7])]


def test_window_cogroup_stream_equals_batch_for_closed_windows(spark, tmp_path):
    from tideline.operators.joins import window_cogroup

    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    for i, rows in enumerate(_behavior_batches()):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_window_cogroup(spark, root + "/in/*", root + "/out", root + "/ckpt")
    everything = spark.createDataFrame([r for b in _behavior_batches() for r in b], schema)

    def side(name):
        return everything.filter(F.col("behavior") == name).select(
            "user_id", "seq", "product_id", F.col("timestamp").alias("t"))

    want = sorted((r.user_id, r.window_start, r.left_values, r.right_values) for r in
                  window_cogroup(side("cart"), side("buy"), "user_id", "t", 10, "seq",
                                 "product_id").collect() if r.window_start + 10 <= 490)
    got = sorted((r.user_id, int(r.window_start.timestamp()), r.cart_products, r.buy_products)
                 for r in spark.read.parquet(root + "/out").collect())
    assert got == want and got


def test_window_first_order_and_amounts_streams(spark, tmp_path):
    import datetime as dt

    root = str(tmp_path)
    schema = "trade_no string, title string, money int, user_id int, create_time timestamp"

    def at(seconds):
        return dt.datetime(2026, 11, 23, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    # Made-up course orders; the last one closes every earlier window.
    batches = [[("b", "Spark", 10, 1, at(1)), ("a", "Spark", 20, 2, at(1)),
                ("c", "Spark", 5, 3, at(3))],
               [("d", "Flow", 7, 4, at(6)), ("e", None, 9, 5, at(8))],
               [("z", "Flow", 1, 6, at(500))]]
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_window_first_order(spark, root + "/in/*", root + "/first", root + "/ck_first")
        jobs.run_window_amounts(spark, root + "/in/*", root + "/amounts", root + "/ck_amounts")
    first = sorted((r.title, r.trade_no, r.money, r.user_id)
                   for r in spark.read.parquet(root + "/first").collect())
    assert first == [("Flow", "d", 7, 4), ("Spark", "a", 35, 2)]
    amounts = sorted((int(r.window_start.timestamp()) % 3600, r.amounts, r.total)
                     for r in spark.read.parquet(root + "/amounts").collect())
    assert amounts == [(0, [5, 7, 9, 10, 20], 51)]


def test_processing_time_counts_cover_every_row(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    rows = [(1, 1, 1, 1, "pv", 5), (2, 1, 1, 1, "pv", 1), (3, 2, 1, 1, "buy", None),
            (4, 2, 1, 1, None, 9)]
    _write_increment(spark, rows[:2], schema, root + "/in", 0)
    jobs.run_processing_time_counts(spark, root + "/in/*", root + "/out", root + "/ckpt")
    _write_increment(spark, rows[2:], schema, root + "/in", 1)
    jobs.run_processing_time_counts(spark, root + "/in/*", root + "/out", root + "/ckpt")
    updates = spark.read.parquet(root + "/out")
    latest = updates.groupBy("behavior", "window_start").agg(F.max_by("rows", "batch_id")
                                                             .alias("rows"))
    totals = {r.behavior: r.total for r in latest.groupBy("behavior")
              .agg(F.sum("rows").alias("total")).collect()}
    # Time is the processing clock, so only the totals per behaviour are fixed.
    assert totals == {"pv": 2, "buy": 1, None: 1}


def test_session_join_stream_equals_batch_for_closed_sessions(spark, tmp_path):
    from tideline.operators.joins import session_pairs

    root = str(tmp_path)
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, " \
             "timestamp long"
    batches = _behavior_batches()
    for i, rows in enumerate(batches):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_session_join(spark, root + "/in/*", root + "/out", root + "/ckpt", max_files=1)
    everything = spark.createDataFrame([r for b in batches for r in b], schema)

    def side(name):
        return everything.filter(F.col("behavior") == name).select(
            "user_id", "seq", "product_id", F.col("timestamp").alias("t"))

    want = sorted((r.l_seq, r.r_seq, r.session_start) for r in
                  session_pairs(side("cart"), side("buy"), "user_id", "t", 10).collect()
                  if r.session_start < 400)
    got = sorted((r.cart_seq, r.buy_seq, int(r.session_start.timestamp()))
                 for r in spark.read.parquet(root + "/out/pairs").collect())
    assert got == want and got


LOG = "seq long, user_id long, product_id long, category_id long, behavior string, timestamp long"


def _carts_left(log, patience=3600):
    """Unsettled carts whose time is over, row by row."""
    now = max(r[5] for r in log) - 10
    buys = {(r[1], r[2], r[5]) for r in log if r[4] == "buy"}
    return sorted({(r[0], r[1], r[2], r[5]) for r in log if r[4] == "cart" and r[5] + patience <= now and not any(
        (u, p) == (r[1], r[2]) and r[5] <= t <= r[5] + patience for u, p, t in buys)})


def test_abandoned_carts_do_not_depend_on_arrival_order(spark, tmp_path):
    import random

    rnd = random.Random(5)
    log = [(i, rnd.randint(1, 3), rnd.randint(1, 3), 1, rnd.choice(["cart", "buy", "pv"]), rnd.randint(0, 20_000))
           for i in range(90)]
    log += [(90, 9, 9, 1, "cart", 5000), (90, 9, 9, 1, "cart", 5000), (91, 8, 8, 1, "cart", 0), (92, 8, 8, 1, "buy", 3600)]
    for order in range(2):
        rnd.shuffle(log)
        root = f"{tmp_path}/{order}"
        for i in range(3):  # stopped and resumed after each third
            _write_increment(spark, log[i::3], LOG, root + "/in", i)
            jobs.run_abandoned_carts(spark, root + "/in/*", root + "/out", root + "/ckpt")
        found = jobs.read_abandoned_carts(spark, root + "/out").select("cart_seq", "user_id", "product_id", "cart_time")
        assert sorted(map(tuple, found.collect())) == _carts_left(log)


def test_late_buy_withdraws_a_reported_cart(spark, tmp_path):
    root = str(tmp_path)
    steps = [([(1, 1, 1, 1, "cart", 0), (2, 5, 5, 1, "pv", 3610)], [1]), ([(3, 1, 1, 1, "buy", 3600)], []),
             ([(4, 1, 1, 1, "cart", 1)], []), ([(5, 1, 2, 1, "cart", 5)], []), ([(6, 5, 5, 1, "fav", 3615)], [5])]
    for i, (rows, reported) in enumerate(steps):
        _write_increment(spark, rows, LOG, root + "/in", i)
        jobs.run_abandoned_carts(spark, root + "/in/*", root + "/out", root + "/ckpt")
        assert [r.cart_seq for r in jobs.read_abandoned_carts(spark, root + "/out").collect()] == reported


def test_two_inputs_share_state_and_a_timer_over_a_restart(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, key long, value long"
    for i, rows in enumerate([[(1, 1, -5), (2, 2, -1), (3, 3, 7)], [(9, 1, 4), (10, 3, -2), (11, 1, 6)], [(30, 4, 0)]]):
        _write_increment(spark, rows, schema, root + "/in", i)
        jobs.run_answered_corrections(spark, root + "/in/*", root + "/out", root + "/ckpt", within=10)
    found = spark.read.parquet(root + "/out").select("key", "correction_seq", "reading_seq").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 9), (2, 2, None), (3, 10, None)]


def test_stage_counts_cover_more_batches_than_spark_remembers(spark, tmp_path):
    root = str(tmp_path)
    schema = "seq long, feed string, value string"
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        for i in range(4):
            _write_increment(spark, [(i, "feed_a", "had,x")], schema, root + "/in", i)
        rows = jobs.run_filtered_word_count(spark, [root + "/in/*"], root + "/out", root + "/ckpt", max_files=1)
    finally:
        spark.conf.set(key, before)
    assert rows == {"merged": 4, "filtered": 4, "counts": 8}


def test_replayed_batch_reaches_the_sink_once(spark, tmp_path):
    from tideline.operators.udf import deliver_batches
    from tideline.streaming.io import batch_partition_writer

    out, calls = str(tmp_path / "out"), []

    def sink(batch, batch_id):
        batch_partition_writer(out)(batch, batch_id)
        calls.append(batch_id)

    deliver = deliver_batches(sink, str(tmp_path / "ledger"))
    for batch_id in (0, 1, 1):
        deliver(spark.range(3), batch_id)
    sink(spark.range(3), 1)  # a stop between the write and its marker repeats the write
    assert calls == [0, 1, 1] and spark.read.parquet(out).count() == 6


class _Stored:
    """One group's state, as the state store hands it to a fold."""

    exists, get = False, None

    def update(self, values):
        self.exists, self.get = True, values

    def remove(self):
        self.exists, self.get = False, None
