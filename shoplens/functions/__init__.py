"""Column expressions shared by the shoplens operators."""

from shoplens.functions.dates import (as_timestamp, from_epoch_seconds, month_key, parse_typed_date,
                                      seconds_between, with_parsed_order_date, with_typed_date)
from shoplens.functions.email import email_is_valid
from shoplens.functions.money import (line_revenue, money, percent_change, percent_of,
                                      rounded_ratio)
from shoplens.functions.text import clean_product_name, is_blank, strip_space, title_case_runs

__all__ = [
    "as_timestamp", "clean_product_name", "from_epoch_seconds", "seconds_between", "email_is_valid", "is_blank", "line_revenue",
    "money", "month_key", "parse_typed_date", "with_parsed_order_date", "with_typed_date", "percent_change",
    "percent_of", "rounded_ratio", "strip_space", "title_case_runs",
]
