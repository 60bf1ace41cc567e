import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from probelake.operators import quality, reports
from probelake.plans import reports as jobs


def test_table_preview_order(spark, data_dir):
    rows = jobs.table_preview(spark, data_dir).collect()
    keys = [tuple(r[c] for c in reports.DIE_ORDER) for r in rows]
    assert len(rows) == 20 and keys == sorted(keys)


def test_contract_check_kinds(spark):
    from datetime import datetime

    # Made-up device list and die rows: one unknown device, a lower-case test name, NULL optionals.
    devices = spark.createDataFrame([("D1", ["IDDQ", "VTH"])], "device string, required_tests array<string>")
    rows = [
        ("D1", "P", 10, 1, 1.0, {"IDDQ": 1.0, "vth": 2.0}),
        ("D1", None, None, 1, 1.0, None),
        ("DX", "P", 10, None, 1.0, {"IDDQ": 1.0}),
    ]
    die = spark.createDataFrame(
        rows, "device string, test_program string, soft_bin int, site_num int, test_time_ms float, parametric_tests map<string,float>"
    ).withColumn("test_timestamp", F.lit(datetime(2026, 1, 1)))
    got = {(r.device, r.kind, r.item): r.violations for r in quality.contract_check(die, devices).collect()}
    assert got == {
        ("D1", "missing_test", "VTH"): 1,
        ("D1", "unexpected_test", "vth"): 1,
        ("D1", "null_value", "test_program"): 1,
        ("D1", "null_value", "soft_bin"): 1,
        ("D1", "null_value", "parametric_tests"): 1,
        ("DX", "unknown_device", ""): 1,
        ("DX", "null_value", "site_num"): 1,
    }
