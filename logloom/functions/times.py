"""Parsing and formatting of the time formats found in the inputs.

All instants are read in the session time zone, which jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in access-log time stamps.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
LOG_TIME_SHAPE = rf"^[0-9]{{2}}/({MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
OUTPUT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Payment times: "May 6, 2024 1:05:09 PM" (a space or a narrow no-break
# space before AM/PM), or ISO "2024-05-06T13:05:09".
PAYMENT_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"
PAYMENT_TIME_SHAPE = rf"^({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)$"
ISO_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def parse_log_time(text: Column) -> Column:
    """Strictly parse ``dd/MMM/yyyy:HH:mm:ss``; NULL for any other shape or an impossible date."""
    return F.when(
        text.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    )


def format_log_time(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, OUTPUT_TIME_FORMAT)


def parse_payment_time(text: Column) -> Column:
    """Parse a payment time in either the long English or the ISO form."""
    normal = F.regexp_replace(text, "\u202f", " ")
    english = F.when(
        normal.rlike(PAYMENT_TIME_SHAPE), F.try_to_timestamp(normal, F.lit(PAYMENT_TIME_FORMAT))
    )
    iso = F.when(text.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT)))
    return F.coalesce(english, iso)
