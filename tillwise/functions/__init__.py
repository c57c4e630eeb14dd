"""Column expressions shared by the operators."""

from tillwise.functions.columns import (
    AGE_BANDS, CATEGORIES, age_band, band_order, day_order, is_bad_invoice_date,
    items_text, month_text, parse_invoice_date, revenue_sum, strip_white_space,
    utc_date, weekday_name,
)
