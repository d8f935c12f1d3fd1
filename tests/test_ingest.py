"""Typed ingestion with reasons for rejected lines."""

from tideline.sources.ingest import BEHAVIOR, ORDER_DELIVERY, ORDER_ITEM, parse_lines


def _parse(spark, values, schema):
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    return sorted(parse_lines(df, schema, keep=["seq"]).collect(), key=lambda r: r.seq)


def test_behavior_lines(spark):
    # Made-up log lines, including deliberately malformed ones.
    rows = _parse(spark, ["1,2,3,pv,100", "1,2,3,pv,100,extra", "", "1,2", "x,2,3,pv,100",
                          "   ", "1,2,3,PV,100", "1,2,3,pv,100\r", "1,2,3,pv,1.5", ",,,,,",
                          "1,2,3,,100", "1,2,3,pv,100,,"], BEHAVIOR)
    got = [(r.reason, r.user_id, r.behavior, r.timestamp) for r in rows]
    assert got == [
        (None, 1, "pv", 100), (None, 1, "pv", 100), ("blank", None, None, None),
        ("too_few_fields", None, None, None), ("bad_number", None, None, None),
        ("too_few_fields", None, None, None), (None, 1, "PV", 100),
        ("bad_number", None, None, None), ("bad_number", None, None, None),
        ("too_few_fields", None, None, None), (None, 1, "", 100), (None, 1, "pv", 100)]


def test_order_lines(spark):
    # Made-up order item lines.
    items = _parse(spark, ["7,pen,1.5", "7,pen, large,2", "x,pen,1", "8,cup", "9,a,b,3",
                           "10,mug, 2 "], ORDER_ITEM)
    assert [(r.reason, r.order_id, r.product_name, r.price) for r in items] == [
        (None, 7, "pen", 1.5), ("bad_number", None, None, None), ("bad_number", None, None, None),
        ("too_few_fields", None, None, None), ("bad_number", None, None, None),
        (None, 10, "mug", 2.0)]
    deliveries = _parse(spark, ["7,noon,1 Road, Town", " 7,noon,x", "8,,addr", "9,t"],
                        ORDER_DELIVERY)
    assert [(r.reason, r.order_id, r.time_stamp, r.address) for r in deliveries] == [
        (None, 7, "noon", "1 Road"), ("bad_number", None, None, None), (None, 8, "", "addr"),
        ("too_few_fields", None, None, None)]


def test_lines_round_trip_exactly(spark, tmp_path):
    from tideline.sources.lines import read_lines, write_lines

    # Made-up raw lines with a carriage return, spaces, an empty line and non-ASCII text.
    rows = [(0, "a/b=1.csv", "1,2,3,pv,5\r"), (1, "a/b=1.csv", ""), (2, "c.csv", "  x  "),
            (3, "c.csv", "数据,ü"), (4, "a/b=1.csv", "last")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    path = str(tmp_path / "lines")
    write_lines(df, path, group="file_name", order="line_id")
    back = sorted(tuple(r) for r in read_lines(spark, path, group="file_name")
                  .select("file_name", "value").collect())
    assert back == sorted((f, v) for _, f, v in rows)


def test_regex_acceptance_agrees_with_field_checks(spark):
    import random

    from tideline.sources.ingest import (
        BEHAVIOR,
        ORDER_DELIVERY,
        ORDER_ITEM,
        accepted_rows,
        parse_lines,
        rejected_rows,
    )

    rnd = random.Random(11)
    pieces = ["1", "23", "-4", "+5", "9223372036854775807", "9223372036854775808", "x", "pv",
              "", " ", "\r", "\n", "1.5", ".5", "2e3", " 7 ", ",", ",,", "a,b", "0"]
    lines = ["", ",", ",,,,,", "1,2,3,pv,5", "1,2,3,pv,5,,", "1,2,3,,5", "7,noon,", "7,noon,,x",
             "7,,addr", "7,pen, 2 ", "7,pen,2,"]
    for _ in range(400):
        lines.append(",".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 7))))
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, value string")
    for schema in (BEHAVIOR, ORDER_ITEM, ORDER_DELIVERY):
        parsed = parse_lines(df, schema, keep=["seq"])
        # Rejected exactly when the field-by-field rules give a reason.
        rows = parsed.select("outcome", "reason").collect()
        assert all((r.outcome == "accepted") == (r.reason is None) for r in rows)
        # The accepted rows equal a model of the rules in Python.
        got = {r.seq for r in accepted_rows(parsed, ["seq"]).collect()}
        want = {i for i, v in enumerate(lines) if _model_accepts(v, schema)}
        assert got == want
        rejected = {r.seq for r in rejected_rows(parsed, ["seq"]).collect()}
        assert rejected == set(range(len(lines))) - want


def _model_accepts(value, schema):
    import re

    if value == "":
        return False
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < schema.min_fields:
        return False
    for f in schema.fields:
        text = fields[f.position - 1]
        if f.kind == "long":
            if not re.fullmatch(r"[+-]?[0-9]+", text) or not -2**63 <= int(text) < 2**63:
                return False
        if f.kind == "double":
            core = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
            if not re.fullmatch(r"[\x00-\x20]*" + core + r"[\x00-\x20]*", text):
                return False
    return True


def test_counted_write_reports_the_lines_it_wrote(spark, tmp_path):
    from tideline.plans.words import write_counted_lines
    from tideline.sources.lines import read_lines

    words = ["a", "b", "c", "d", "a", "b", "a", "b"]
    df = spark.createDataFrame([(w,) for w in words], "value string")
    path = str(tmp_path / "out")
    assert write_counted_lines(df, path) == 8
    assert sorted(r.value for r in read_lines(spark, path).collect()) == sorted(words)
