"""Readers for the portfolio feeds, with their stored schemas.

Each feed is a Parquet dataset ``<data_dir>/<name>.parquet``.  Batch reads take
the schema stored in the Parquet footer; streaming reads need it declared, so
the feed schemas are written out here as DDL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_SNAPSHOTS = "account_snapshots"
TERM_LOAN_FEATURES = "term_loan_features"
INCOMING_TXN_MONTHLY = "incoming_txn_monthly"
INCOMING_TXN_WIDE = "incoming_txn_wide"
ACTIVITY_METRICS = "activity_metrics"
PRODUCT_CATALOG = "product_catalog"
CUSTOMER_ROLLUP = "customer_rollup"
EXCHANGE_RATES = "exchange_rates"

# Stored schema of the account snapshot feed, in column order.
ACCOUNT_SNAPSHOTS_DDL = (
    "rpt_prd_end_dt string, apms_cstmr_id bigint, uen string, src_stm_cd string, acct_num string, "
    "acct_id bigint, ac_open_dt date, ac_tp_cd string, int_rate_tp string, ac_maturity_dt date, "
    "tsys_corp_limit double, prod_cd string, prod_nm string, fcy_purpose string, ccy string, "
    "original_auth_amt double, rlvr_ind string, amortizing_ind string, lvl1_prod_dsc string, "
    "lvl2_prod_dsc string, lvl3_prod_dsc string, lvl4_prod_dsc string, balance decimal(18,2), "
    "rvlvr_ind string, txn_nbr int, txn_vol decimal(18,2), exg_rate_val decimal(9,4), load_ts timestamp"
)

# Stored schema of the monthly incoming-transaction feed, in column order.
INCOMING_TXN_MONTHLY_DDL = (
    "uen string, rpt_prd_end_dt string, sum_credit_trans1 decimal(18,2), "
    "sum_credit_trans_ext1 decimal(18,2), txn_nbr int, exg_rate_val decimal(9,4), load_ts timestamp"
)



def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order (commas inside type parentheses ignored)."""
    return [field.strip().split(" ")[0] for field in re.split(r",(?![^()]*\))", ddl) if field.strip()]


# Stored schemas of the other feeds, in column order.
TERM_LOAN_FEATURES_DDL = (
    "uen string, acct_id bigint, rpt_prd_end_dt string, balance_new_1 decimal(18,2), int_rate double, "
    "amortization_end_loan_months int, maturity_dt date"
)
INCOMING_TXN_WIDE_DDL = "uen string, rpt_prd_end_dt date, " + ", ".join(
    f"sum_credit_trans{i} decimal(18,2)" for i in range(1, 19))
ACTIVITY_METRICS_DDL = "row_id bigint, primary_key bigint, date string, col1 string, numerical_value double"
PRODUCT_CATALOG_DDL = (
    "catalogue_id bigint, prod_cd string, prod_nm string, lvl1_prod_dsc string, lvl2_prod_dsc string, "
    "lvl3_prod_dsc string, lvl4_prod_dsc string, rvlvr_ind string, status string, launch_dt date"
)
CUSTOMER_ROLLUP_DDL = (
    "uen string, rpt_prd_end_dt date, currency string, deposit_balance double, credit_balance double, "
    "conversion_rate_to_usd double, conversion_rate_to_cad double, prev_deposit_balance_usd double, "
    "prev_deposit_balance_cad double, prev_credit_balance_usd double, prev_credit_balance_cad double, "
    "incoming_txn_usd double, incoming_txn_cad double, prev_incoming_txn_usd double, prev_incoming_txn_cad double, "
    "current_products string, total_possible_products int"
)

ACCOUNT_SNAPSHOT_COLUMNS = ddl_columns(ACCOUNT_SNAPSHOTS_DDL)
INCOMING_TXN_MONTHLY_COLUMNS = ddl_columns(INCOMING_TXN_MONTHLY_DDL)

EXCHANGE_RATES_DDL = (
    "rate_id bigint, rate_dt date, ccy string, usd_per_unit decimal(12,6), published_ts timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a feed inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a dataset with the schema stored alongside it."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one feed of a data folder by name."""
    return read_dataset(spark, table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Load a table registered in the session catalog."""
    return spark.table(name)


def run_sql(spark: SparkSession, text: str, params: dict | None = None) -> DataFrame:
    """Runs SQL text (for example a query of named CTEs) with named ``:parameters`` bound."""
    return spark.sql(text, args=params or None)


# Declared schema of every feed, by name.
FEED_SCHEMAS = {
    ACCOUNT_SNAPSHOTS: ACCOUNT_SNAPSHOTS_DDL,
    TERM_LOAN_FEATURES: TERM_LOAN_FEATURES_DDL,
    INCOMING_TXN_MONTHLY: INCOMING_TXN_MONTHLY_DDL,
    INCOMING_TXN_WIDE: INCOMING_TXN_WIDE_DDL,
    ACTIVITY_METRICS: ACTIVITY_METRICS_DDL,
    PRODUCT_CATALOG: PRODUCT_CATALOG_DDL,
    CUSTOMER_ROLLUP: CUSTOMER_ROLLUP_DDL,
    EXCHANGE_RATES: EXCHANGE_RATES_DDL,
}


def check_schema(df: DataFrame, ddl: str) -> list[str]:
    """Differences between a frame's columns and a declared schema: missing, retyped and extra columns.

    Only names and types are compared (the schema lives in the Parquet footer,
    so this reads no data).  An empty list means the frame conforms.
    """
    declared = {}
    for field in re.split(r",(?![^()]*\))", ddl):
        name, _, dtype = field.strip().partition(" ")
        declared[name] = dtype.strip().replace(" ", "").lower()
    actual = {name: dtype.replace(" ", "").lower() for name, dtype in df.dtypes}
    problems = [f"missing column {n} ({t})" for n, t in declared.items() if n not in actual]
    problems += [f"column {n} is {actual[n]}, expected {t}" for n, t in declared.items()
                 if n in actual and actual[n] != _spark_type_name(t)]
    problems += [f"unexpected column {n} ({t})" for n, t in actual.items() if n not in declared]
    return problems


def _spark_type_name(ddl_type: str) -> str:
    return {"int": "int", "integer": "int", "long": "bigint", "bigint": "bigint"}.get(ddl_type, ddl_type)


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """The feed unchanged if it matches its declared schema; otherwise a ValueError listing every difference."""
    problems = check_schema(df, FEED_SCHEMAS[name])
    if problems:
        raise ValueError(f"{name} does not match its declared schema: " + "; ".join(problems))
    return df
