"""Every job that has reference SQL returns the same rows as DuckDB running it, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from meteoflow.jobs import checks, loads, marts, raw, reports
from tests.helpers import assert_same_bag, assert_same_fingerprint, assert_same_sequence

MODULES = (raw, loads, marts, reports, checks)
CASES = [(mod, name) for mod in MODULES for name in mod.REFERENCE_SQL]
ORDERED = {
    "temperature_trend": ["location_id", "date_range_start"],
    "temperature_fluctuation": ["location_id", "date_range_start"],
    "upcoming_alerts": ["location_id", "date"],
    "top_cities_recent": ["location_id", "avg_temperature"],
    "heat_alert_count": ["heat_alert_days"],
}
SLOW = {"resume_staged_load"}
# Jobs whose output grows with pairs of rows: on the odd tables they are compared through
# an aggregate fingerprint of every column instead of row by row.
PAIRS = {"temperature_comparison", "temperature_comparison_incremental", "three_way_compare"}


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, sf_small, odd_dir, mod, name, which):
    if name in SLOW and which == "odd":
        pytest.skip("restart scenario is covered on the small tables")
    data_dir = sf_small if which == "small" else odd_dir
    df = getattr(mod, name)(spark, data_dir)
    sql = mod.REFERENCE_SQL[name]
    if name in ORDERED:
        assert_same_sequence(df, data_dir, sql, ORDERED[name])
    elif name in PAIRS and which == "odd":
        assert_same_fingerprint(df, data_dir, sql)
    else:
        assert_same_bag(df, data_dir, sql)
