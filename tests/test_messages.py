import json
import os

import pytest

from row_checks import assert_same_rows
from probelake.plans import ingest as jobs
from probelake.sources import messages, tables


def _python_decode(data_dir):
    """Brute-force decoding with the json module, for comparison."""
    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT key, value FROM read_parquet('{data_dir}/tester_messages.parquet')"
    ).fetchall()
    seen, out = set(), []
    for key, value in rows:
        if (key, value) in seen:
            continue
        seen.add((key, value))
        if value is None or len(value) == 0:
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(doc, dict):
            continue
        h = doc.get("header") or {}
        if not all(h.get(k) is not None for k in ("lot_id", "wafer_id", "device")):
            continue
        try:
            name = bytes(key).decode("utf-8") if key is not None else doc.get("file")
        except UnicodeDecodeError:
            name = doc.get("file")
        tests = {}
        for t in doc.get("tests") or []:
            tests.setdefault((t["x"], t["y"], t["td"]), {})[t["name"]] = t["result"]
        for p in doc.get("parts") or []:
            out.append((name, h["lot_id"], h["wafer_id"], h["device"], p["x"], p["y"], p["td"], p["hbin"],
                        p.get("site"), tests.get((p["x"], p["y"], p["td"]), {})))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assemble_die_matches_python(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = _python_decode(d)
    got = jobs.assemble_die(spark, d).collect()
    assert len(got) == len(expected)
    norm = lambda m: tuple(sorted((k, round(v, 4)) for k, v in m.items()))
    exp = sorted((r[:9] + (norm(r[9]),) for r in expected), key=str)
    act = sorted(((r.stdf_filename, r.lot_id, r.wafer_id, r.device, r.die_x, r.die_y, r.touchdown, r.bin,
                   r.site_num, norm(r.parametric_tests)) for r in got), key=str)
    assert act == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letters_match_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.dead_letter_messages(spark, d), messages.DEAD_LETTER_SQL, d)


def test_dead_letter_reasons(spark):
    # Made-up messages covering each reason, plus one that decodes.
    good = json.dumps({"file": "f", "header": {"lot_id": "L", "wafer_id": "W", "device": "D"},
                       "parts": [{"x": 1, "y": 2, "td": 1, "hbin": 1, "sbin": 10, "t_ms": 5.0, "ts": "2026-01-01T00:00:00Z"}],
                       "tests": [{"x": 1, "y": 2, "td": 1, "name": "IDDQ", "result": 1.5}]}).encode()
    no_device = json.dumps({"header": {"lot_id": "L", "wafer_id": "W"}}).encode()
    rows = [(b"k1", None), (b"k2", b""), (b"k3", good[:-5]), (b"k4", no_device), (None, good), (b"\xff", b"[1, 2]")]
    df = spark.createDataFrame(
        [(k, v, "t", 0, i, None) for i, (k, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    reasons = {r.offset: (r.reason, r.message_key) for r in messages.dead_letters(df).collect()}
    assert reasons == {0: ("null_value", "k1"), 1: ("empty_value", "k2"), 2: ("not_json", "k3"),
                       3: ("missing_field", "k4"), 5: ("not_json", None)}
    die = messages.assemble_die(df).collect()
    assert len(die) == 1 and die[0].stdf_filename == "f" and die[0].parametric_tests == {"IDDQ": 1.5}


def test_landed_files_keep_their_names(spark, tmp_path):
    # Made-up file names and contents.
    from probelake.streaming.files import tester_file_ingest

    names = {"lot+1 a%20b.stdf", "plain.stdf", "Prüfung #7.stdf"}
    (tmp_path / "landing").mkdir()
    for name in names:
        (tmp_path / "landing" / name).write_text("no document")
    found = tester_file_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect()
    assert {r.file_name for r in found} == names and not any(r.decodes for r in found)


def test_file_lineage(spark):
    import json
    from datetime import datetime

    def value(parts, **header):
        base = {"lot_id": "L", "wafer_id": "1", "device": "D", "start_ts": "2026-03-01T10:00:00Z", "n_parts": 2}
        document = {"file": "inside", "header": {**base, **header}, "parts": [{"x": i, "y": 0, "td": 1} for i in range(parts)], "tests": []}
        return json.dumps(document).encode()

    # Made-up messages: a redelivery, a short file, no declaration, junk beside a good delivery, junk alone, no name at all.
    rows = [
        (b"a", value(2), 1), (b"a", value(2), 5), (b"b", value(1), 2), (b"c", value(2, n_parts=None, start_ts="soon"), 3),
        (None, value(2), 4), (b"d", b"{", 1), (b"d", value(2), 2), (b"e", b"", 7), (None, b"junk", 1), (b"f", None, 1),
    ]
    messages_ = spark.createDataFrame(
        [(k, v, "t", 0, i, datetime(2026, 3, 2, hour)) for i, (k, v, hour) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = {r.file_name: r for r in messages.file_lineage(messages_).collect()}
    facts = {n: (r.deliveries, r.status, r.declared_die, r.loaded_die, r.complete) for n, r in got.items()}
    assert facts == {
        "a": (2, "loaded", 2, 2, True),
        "b": (1, "loaded", 2, 1, False),
        "c": (1, "loaded", None, 2, False),
        "inside": (1, "loaded", 2, 2, True),
        "d": (2, "loaded", 2, 2, True),
        "e": (1, "dead_letter", None, None, False),
        "f": (1, "dead_letter", None, None, False),
    }
    assert got["a"].first_received.hour == 1 and got["a"].last_received.hour == 5
    assert got["c"].tested_at is None and got["a"].tested_at is not None


def test_loaded_die_are_those_of_assembly(spark, data_dir):
    topic = tables.read_table(spark, data_dir, "tester_messages")
    lineage = {r.file_name: r.loaded_die for r in messages.file_lineage(topic).where("status = 'loaded'").collect()}
    assert lineage == {r.stdf_filename: r["count"] for r in messages.assemble_die(topic).groupBy("stdf_filename").count().collect()}
