"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from marketbars.functions.text import (
    digest_line,
    format_two_decimals,
    iso_date_literal,
    json_object,
    month_index,
    normalize_symbol,
    parse_decimal,
    parse_iso_date,
    parse_whole,
    request_url,
    strip_ws,
    utc_date,
)
