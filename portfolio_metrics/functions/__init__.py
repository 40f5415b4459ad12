"""Column expressions shared by every report: dates, money, lists, text and conditions."""

from portfolio_metrics.functions.dates import (
    ISO_DATE_SHAPE,
    is_iso_date_text,
    parse_date,
    parse_iso_date,
    period_bounds,
    text_date_range,
    utc_date,
    year_offset,
)
from portfolio_metrics.functions.lists import (
    count_listed_items,
    join_list,
    level_count,
    non_empty_flag,
    or_empty,
    share,
    size_change,
    sorted_set,
)
from portfolio_metrics.functions.logic import case_when
from portfolio_metrics.functions.money import (
    as_double,
    at_fixed_rate,
    at_row_rate,
    convert_by_currency,
    convert_two_rates,
    flag_any_positive,
    flag_net_positive,
    fx_fallback,
    percent_change,
    relative_change,
    scaled_baseline,
    sum_columns,
    sum_when,
)
from portfolio_metrics.functions.text import (
    clean_key_part,
    composite_key,
    normalize_level,
    normalize_text,
    yes_no_flag,
)

# Names under which the shared expressions are documented in the README.
fx_row_rate = at_row_rate
fx_fixed_rate = at_fixed_rate
fx_by_currency = convert_by_currency
fx_two_rates = convert_two_rates
array_or_empty = or_empty
flag_non_empty = non_empty_flag
penetration_share = share
penetration_growth = size_change
list_to_text = join_list
count_listed_products = count_listed_items

__all__ = [
    "ISO_DATE_SHAPE",
    "array_or_empty",
    "as_double",
    "at_fixed_rate",
    "at_row_rate",
    "case_when",
    "clean_key_part",
    "composite_key",
    "convert_by_currency",
    "convert_two_rates",
    "count_listed_items",
    "count_listed_products",
    "flag_any_positive",
    "flag_net_positive",
    "flag_non_empty",
    "fx_by_currency",
    "fx_fallback",
    "fx_fixed_rate",
    "fx_row_rate",
    "fx_two_rates",
    "is_iso_date_text",
    "join_list",
    "level_count",
    "list_to_text",
    "non_empty_flag",
    "normalize_level",
    "normalize_text",
    "or_empty",
    "parse_date",
    "parse_iso_date",
    "penetration_growth",
    "penetration_share",
    "percent_change",
    "period_bounds",
    "relative_change",
    "scaled_baseline",
    "share",
    "size_change",
    "sorted_set",
    "sum_columns",
    "sum_when",
    "text_date_range",
    "utc_date",
    "year_offset",
    "yes_no_flag",
]
