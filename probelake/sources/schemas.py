"""Table contracts: the fixed schemas every job reads with and writes to.

Reading with these schemas (never an inferred one) keeps types stable across
files written by different producers, and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six parametric tests that get wide per-wafer statistics.
CORE_TESTS = ("IDDQ", "VTH", "FREQ", "VCCMIN", "LEAKAGE", "TEMP")

WAFER_KEY = ("lot_id", "wafer_id", "device")
DATE_PARTS = ("year", "month", "day")


_TYPES = {
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
    "array<double>": T.ArrayType(T.DoubleType()),
    "array<array<double>>": T.ArrayType(T.ArrayType(T.DoubleType())),
    "map<string,float>": T.MapType(T.StringType(), T.FloatType()),
    "map<string,double>": T.MapType(T.StringType(), T.DoubleType()),
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
}


def _fields(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` using the type names above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DIE_RESULTS = _fields(
    "stdf_filename string, lot_id string, wafer_id string, device string, test_program string, "
    "test_timestamp timestamp, die_x int, die_y int, bin int, hbin int, soft_bin int, site_num int, "
    "test_time_ms float, parametric_tests map<string,float>, ingestion_timestamp timestamp"
)

TESTER_MESSAGES = _fields(
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)

DEVICES = _fields(
    "device string, family string, grid_cols int, grid_rows int, gross_die int, die_width_mm double, "
    "die_height_mm double, wafer_diameter_mm int, test_program string, required_tests array<string>, "
    "released_on date"
)

TEST_LIMITS = _fields(
    "device string, test_name string, test_num int, limit_set string, low_limit double, "
    "high_limit double, units string, effective_from timestamp"
)

MODEL_CATALOG = _fields(
    "model_key string, model_name string, output_kind string, n_features int, feature_names array<string>"
)

TRAINING_RUNS = _fields(
    "run_id string, experiment string, model_name string, device string, started_at timestamp, "
    "ended_at timestamp, status string, params map<string,string>, metrics map<string,double>, "
    "train_rows bigint, test_rows bigint, data_as_of date"
)

MODEL_VERSIONS = _fields(
    "model_name string, version int, run_id string, stage string, created_at timestamp, "
    "last_updated_at timestamp"
)

ACCESS_GRANTS = _fields(
    "user_id string, device string, role string, granted_at timestamp, revoked_at timestamp"
)

SCORING_REQUESTS = _fields(
    "request_id string, received_at timestamp, user_id string, model_key string, "
    "features array<double>, features_batch array<array<double>>, metadata map<string,string>"
)

SERVED_PREDICTIONS = _fields(
    "prediction_id string, model_name string, model_version string, lot_id string, wafer_id string, "
    "input_features map<string,double>, prediction double, confidence double, status string, "
    "prediction_timestamp timestamp, latency_ms double, user_id string"
)

METRIC_SAMPLES = _fields("metric string, labels map<string,string>, ts timestamp, value double")

SERVICE_LOGS = _fields("line string")

SOURCE_TABLES = {
    "die_results": DIE_RESULTS,
    "tester_messages": TESTER_MESSAGES,
    "devices": DEVICES,
    "test_limits": TEST_LIMITS,
    "model_catalog": MODEL_CATALOG,
    "training_runs": TRAINING_RUNS,
    "model_versions": MODEL_VERSIONS,
    "access_grants": ACCESS_GRANTS,
    "scoring_requests": SCORING_REQUESTS,
    "served_predictions": SERVED_PREDICTIONS,
    "metric_samples": METRIC_SAMPLES,
    "service_logs": SERVICE_LOGS,
}

# Stored die table: the decoded die columns plus the date partition columns.
RAW_DIE = T.StructType(
    [
        T.StructField("stdf_filename", T.StringType(), False),
        T.StructField("lot_id", T.StringType(), False),
        T.StructField("wafer_id", T.StringType(), False),
        T.StructField("device", T.StringType(), False),
        T.StructField("test_program", T.StringType(), True),
        T.StructField("test_timestamp", T.TimestampType(), False),
        T.StructField("die_x", T.IntegerType(), False),
        T.StructField("die_y", T.IntegerType(), False),
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("hbin", T.IntegerType(), False),
        T.StructField("soft_bin", T.IntegerType(), True),
        T.StructField("site_num", T.IntegerType(), True),
        T.StructField("test_time_ms", T.FloatType(), True),
        T.StructField("parametric_tests", T.MapType(T.StringType(), T.FloatType()), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
)

# Die rows decoded from tester messages keep the touchdown number.
DECODED_DIE = _fields(
    "stdf_filename string, lot_id string, wafer_id string, device string, test_program string, "
    "test_timestamp timestamp, die_x int, die_y int, touchdown int, bin int, hbin int, soft_bin int, "
    "site_num int, test_time_ms float, parametric_tests map<string,float>, "
    "ingestion_timestamp timestamp, year int, month int, day int"
)


def _wafer_feature_schema() -> T.StructType:
    fields = [
        T.StructField("lot_id", T.StringType(), False),
        T.StructField("wafer_id", T.StringType(), False),
        T.StructField("device", T.StringType(), False),
    ]
    for name in ("total_die", "wafer_width", "wafer_height", "passed_die", "failed_die"):
        fields.append(T.StructField(name, T.LongType(), True))
    fields += [
        T.StructField("wafer_yield", T.DoubleType(), True),
        T.StructField("avg_test_time_ms", T.DoubleType(), True),
        T.StructField("last_test_timestamp", T.TimestampType(), True),
        T.StructField(
            "bin_distribution",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("bin", T.IntegerType(), True),
                        T.StructField("bin_count", T.LongType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField("edge_passed", T.LongType(), True),
        T.StructField("edge_total", T.LongType(), True),
        T.StructField("edge_die_yield", T.DoubleType(), True),
        T.StructField("center_die_yield", T.DoubleType(), True),
    ]
    for stat in ("mean", "std", "min", "max", "p5", "p95"):
        for test in CORE_TESTS:
            fields.append(T.StructField(f"parametric_{stat}_{test}", T.DoubleType(), True))
    for q in range(1, 5):
        fields.append(T.StructField(f"quadrant_q{q}_yield", T.DoubleType(), True))
    fields += [
        T.StructField("feature_timestamp", T.TimestampType(), True),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
    return T.StructType(fields)


WAFER_FEATURES = _wafer_feature_schema()

LOT_FEATURES = T.StructType(
    [
        T.StructField("lot_id", T.StringType(), False),
        T.StructField("device", T.StringType(), False),
        T.StructField("total_wafers", T.LongType(), True),
        T.StructField("lot_avg_yield", T.DoubleType(), True),
        T.StructField("lot_yield_std", T.DoubleType(), True),
        T.StructField("lot_min_yield", T.DoubleType(), True),
        T.StructField("lot_max_yield", T.DoubleType(), True),
        T.StructField("lot_avg_edge_yield", T.DoubleType(), True),
        T.StructField("lot_avg_center_yield", T.DoubleType(), True),
        T.StructField("lot_total_die", T.LongType(), True),
        T.StructField("lot_passed_die", T.LongType(), True),
        T.StructField("lot_completion_time", T.TimestampType(), True),
        T.StructField("feature_timestamp", T.TimestampType(), True),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
)

MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("prediction_id", T.StringType(), False),
        T.StructField("request_id", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("lot_id", T.StringType(), True),
        T.StructField("wafer_id", T.StringType(), True),
        T.StructField("input_features", T.MapType(T.StringType(), T.DoubleType()), True),
        T.StructField("prediction", T.DoubleType(), False),
        T.StructField("confidence", T.DoubleType(), True),
        T.StructField("prediction_timestamp", T.TimestampType(), False),
        T.StructField("latency_ms", T.DoubleType(), True),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
)

# The four managed tables and their partition columns.
MANAGED_TABLES = {
    "raw_die": (RAW_DIE, ("year", "month", "day", "device")),
    "wafer_features": (WAFER_FEATURES, ("year", "month", "day", "device")),
    "lot_features": (LOT_FEATURES, ("year", "month", "day", "device")),
    "model_predictions": (MODEL_PREDICTIONS, ("year", "month", "day", "model_name")),
}
