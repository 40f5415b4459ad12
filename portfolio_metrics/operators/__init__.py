"""DataFrame building blocks: periods, joins, aggregates, windows and feed-quality checks."""

from portfolio_metrics.operators.joins import null_safe_join
from portfolio_metrics.operators.periods import (
    latest_period,
    rows_at_latest,
    rows_in_months,
    rows_in_trailing_window,
    rows_in_window,
    rows_on_dates,
    with_period,
)
from portfolio_metrics.operators.quality import conformance_counts, latest_load, quarantine_reason
from portfolio_metrics.operators.relational import (
    category_sums,
    complete_keys,
    currency_sums,
    date_durations,
    derive_columns,
    derive_if_present,
    distinct_rows,
    encode_flags,
    fill_defaults,
    filter_between,
    filter_period,
    filter_present,
    filter_prior_window,
    filter_product,
    filter_since,
    filter_values,
    filter_year,
    grouped_sum,
    join_back,
    join_concat_key,
    join_metrics,
    join_on_period,
    latest_rows,
    normalized_join,
    partition_total,
    partition_totals,
    preview_rows,
    product_bag,
    product_bags_by_year,
    product_set,
    relabel_columns,
    select_columns,
    sort_rows,
    trailing_rows,
    union_distinct,
)
from portfolio_metrics.operators.windows import running_sum, running_total

__all__ = [
    "category_sums",
    "complete_keys",
    "conformance_counts",
    "currency_sums",
    "date_durations",
    "derive_columns",
    "derive_if_present",
    "distinct_rows",
    "encode_flags",
    "fill_defaults",
    "filter_between",
    "filter_period",
    "filter_present",
    "filter_prior_window",
    "filter_product",
    "filter_since",
    "filter_values",
    "filter_year",
    "grouped_sum",
    "join_back",
    "join_concat_key",
    "join_metrics",
    "join_on_period",
    "latest_load",
    "latest_period",
    "latest_rows",
    "normalized_join",
    "null_safe_join",
    "partition_total",
    "partition_totals",
    "preview_rows",
    "product_bag",
    "product_bags_by_year",
    "product_set",
    "quarantine_reason",
    "relabel_columns",
    "rows_at_latest",
    "rows_in_months",
    "rows_in_trailing_window",
    "rows_in_window",
    "rows_on_dates",
    "running_sum",
    "running_total",
    "select_columns",
    "sort_rows",
    "trailing_rows",
    "union_distinct",
    "with_period",
]
