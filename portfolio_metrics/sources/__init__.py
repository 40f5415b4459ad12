"""Feed readers and report writers."""

from portfolio_metrics.sources.sinks import (
    checkpoint_root,
    output_path,
    replace_partitions,
    write_dataset,
    write_parquet,
)
from portfolio_metrics.sources.tables import (
    ACCOUNT_SNAPSHOTS,
    ACTIVITY_METRICS,
    CUSTOMER_ROLLUP,
    FEED_SCHEMAS,
    INCOMING_TXN_MONTHLY,
    INCOMING_TXN_WIDE,
    PRODUCT_CATALOG,
    TERM_LOAN_FEATURES,
    check_schema,
    read_catalog_table,
    read_dataset,
    read_table,
    require_schema,
    run_sql,
    table_path,
)

__all__ = [
    "ACCOUNT_SNAPSHOTS",
    "ACTIVITY_METRICS",
    "CUSTOMER_ROLLUP",
    "FEED_SCHEMAS",
    "INCOMING_TXN_MONTHLY",
    "INCOMING_TXN_WIDE",
    "PRODUCT_CATALOG",
    "TERM_LOAN_FEATURES",
    "check_schema",
    "checkpoint_root",
    "output_path",
    "read_catalog_table",
    "read_dataset",
    "read_table",
    "replace_partitions",
    "require_schema",
    "run_sql",
    "table_path",
    "write_dataset",
    "write_parquet",
]
