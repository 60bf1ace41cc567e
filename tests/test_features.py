from pathlib import Path

from row_checks import assert_same_rows
from probelake.operators import features as feat
from probelake.plans import features as jobs

SQL_DIR = Path(feat.__file__).parent


def test_wafer_features_match_sql(spark, data_dir):
    out = jobs.wafer_features_build(spark, data_dir)
    sql = (SQL_DIR / "wafer_features.sql").read_text()
    assert_same_rows(out, sql, data_dir, exclude=("feature_timestamp",))
