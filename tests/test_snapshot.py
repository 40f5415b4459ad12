import datetime as dt

from portfolio_metrics.plans.snapshot import customer_snapshot
from portfolio_metrics.sources.tables import read_table


def test_customer_snapshot_types(spark, data_root):
    df = customer_snapshot(read_table(spark, f"{data_root}/sf0.001", "account_snapshots"), dt.date(2024, 12, 31))
    types = dict(df.dtypes)
    assert types["uen"] == "string"
    assert types["curr_bal_data_availability_indicator"] == "int"
    assert types["prd_curr"] == "array<string>"
    assert types["rpt_prd_end_dt"] == "date"
    assert types["dep_bal_yoy"] == "double"
