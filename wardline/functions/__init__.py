"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from wardline.functions.bands import age_band, band, life_stage
from wardline.functions.dates import month_number, month_start, strict_date, utc_date, utc_hour_start
from wardline.functions.payload import is_blank, well_formed_object, with_parsed_payload
from wardline.functions.text import first_line_normalised, title_case, upper_text

__all__ = [
    "age_band",
    "band",
    "first_line_normalised",
    "is_blank",
    "life_stage",
    "month_number",
    "month_start",
    "well_formed_object",
    "strict_date",
    "title_case",
    "upper_text",
    "utc_date",
    "utc_hour_start",
    "with_parsed_payload",
]
