"""Bad records among good ones: they are skipped or set aside, and the good ones still arrive."""

import json

from probelake.operators.logs import parse_records
from probelake.sources import messages

HEADER = {"lot_id": "L1", "wafer_id": "W1", "device": "DX7100"}


def _part(x, ts="2026-03-01T10:00:00Z"):
    return {"x": x, "y": 0, "td": 1, "hbin": 1, "sbin": 10, "site": 1, "t_ms": 5.0, "ts": ts}


def _test(x, name, result):
    return {"x": x, "y": 0, "td": 1, "num": 1, "name": name, "result": result, "flag": "P"}


def _messages(spark, values):
    rows = [(f"f{i}".encode(), v.encode(), "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


def test_odd_part_and_test_records(spark):
    # Made-up file: an unreadable time, a test measured twice on one touchdown, and one without a name.
    document = {
        "header": HEADER,
        "parts": [_part(0), _part(1, ts="yesterday"), _part(2)],
        "tests": [_test(0, "VTH", 9.0), _test(1, "VTH", 0.5), _test(0, None, 7.0), _test(0, "IDD", 2.0), _test(0, "VTH", 0.4)],
    }
    rows = {r.die_x: r for r in messages.assemble_die(_messages(spark, [json.dumps(document)])).collect()}
    assert {x: r.parametric_tests for x, r in rows.items()} == {0: {"VTH": 0.4, "IDD": 2.0}, 1: {"VTH": 0.5}, 2: {}}
    assert rows[1].test_timestamp is None and rows[0].test_timestamp is not None


def test_objects_followed_by_more_are_dead_letters(spark):
    # Made-up messages: a good one, one with text after it, and two objects in a row.
    good = json.dumps({"header": HEADER, "parts": [_part(0)], "tests": []})
    sent = _messages(spark, [good, good + " xyz", good + good, good + "," + good, good + "\n"])
    assert {(r.offset, r.reason) for r in messages.dead_letters(sent).collect()} == {(1, "not_json"), (2, "not_json"), (3, "not_json")}
    assert {r.stdf_filename for r in messages.assemble_die(sent).collect()} == {"f0", "f4"}


def test_log_lines_with_odd_fields(spark):
    # Made-up log lines.
    good = {"timestamp": "2026-03-01T10:00:00Z", "level": "error", "message": "a", "duration_ms": 12.5}
    lines = [json.dumps(good), json.dumps(good | {"message": "b", "timestamp": "soon", "duration_ms": True}), json.dumps(good) + " {}", "plain text"]
    rows = {r.message: r for r in parse_records(spark.createDataFrame([(line,) for line in lines], "line string")).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].duration_ms == 12.5 and rows["a"].ts is not None
    assert rows["b"].duration_ms is None and rows["b"].ts is None
