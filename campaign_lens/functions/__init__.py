"""Column expressions shared by all operators: ids, dates, flags and text keys."""

from campaign_lens.functions.dates import (
    decode_yyyymmdd,
    invalid_int_date,
    period_first_day,
    period_last_day,
    period_of,
)
from campaign_lens.functions.ids import (
    check_digit,
    clean_id_text,
    given_check_digit,
    member_id_of,
    padded_body_id,
    rut_text,
)
from campaign_lens.functions.text import is_set, key_text, norm_email

__all__ = [
    "check_digit",
    "clean_id_text",
    "decode_yyyymmdd",
    "given_check_digit",
    "invalid_int_date",
    "is_set",
    "key_text",
    "member_id_of",
    "norm_email",
    "padded_body_id",
    "period_first_day",
    "period_last_day",
    "period_of",
    "rut_text",
]
