"""Business rules of the warehouse: vocabularies, flag bits and fixed parameters.

These values define the results of the cleansing and quality jobs; they are
kept together here so a data team can review and change them in one place.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Text values that mean "no value" once trimmed and lower-cased.
NULL_TOKENS = ("", "n/a", "na", "null", "none", "-", "nan", "?")

# Canonical spellings, looked up by the lower-cased cleaned value.
STATUS_VOCABULARY = {
    "completed": "Completed",
    "canceled": "Canceled",
    "cancelled": "Canceled",
    "returned": "Returned",
}
STORE_TYPE_VOCABULARY = {
    "shopping center": "Shopping Center",
    "city center": "City Center",
    "outlet": "Outlet",
    "luxury mall": "Luxury Mall",
}
PAYMENT_VOCABULARY = {
    "bargeld": "Bargeld",
    "kreditkarte": "Kreditkarte",
    "gutschein": "Gutschein",
    "ec-karte": "EC-Karte",
    "ec karte": "EC-Karte",
    "mobile zahlung": "Mobile Zahlung",
    "mobil zahlung": "Mobile Zahlung",
}
LOYALTY_VOCABULARY = {
    "bronze": "Bronze",
    "silber": "Silber",
    "silver": "Silber",
    "gold": "Gold",
    "platin": "Platin",
    "platinum": "Platin",
}

# Boolean spellings in English and German.
TRUE_TOKENS = ("true", "t", "yes", "y", "1", "ja")
FALSE_TOKENS = ("false", "f", "no", "n", "0", "nein")

# Data-quality bits of dq_flags, in bit order 1 to 1024.
FLAG_BITS = (
    ("total_mismatch", 1),
    ("quantity_outlier", 2),
    ("discount_out_of_range", 4),
    ("negative_qty_completed", 8),
    ("placeholder_store", 16),
    ("repaired_from_na", 32),
    ("missing_customer", 64),
    ("discount_flag_conflict", 128),
    ("unparsed_date", 256),
    ("non_uuid_transaction_id", 512),
    ("unparseable_email_domain", 1024),
)
# The mart summary names bit 8 after the full condition.
MART_FLAG_NAMES = tuple(
    ("negative_qty_on_completed" if name == "negative_qty_completed" else name, bit)
    for name, bit in FLAG_BITS
)

# Net revenue excludes total mismatch, quantity outlier, discount out of range
# and placeholder store lines (1 + 2 + 4 + 16).
NET_REVENUE_MASK = 23

QUANTITY_OUTLIER_THRESHOLD = 20
PLACEHOLDER_STORE_IDS = (6,)
PLACEHOLDER_DISTRICT_IDS = (99,)
TAX_RATE = Decimal("0.19")
TOTAL_TOLERANCE = Decimal("0.01")

# Reject reasons of the quarantine.
UNPARSEABLE_DATE = "UNPARSEABLE_DATE"
MISSING_MANDATORY_KEY = "MISSING_MANDATORY_KEY"

# Calendar span of the date dimension and the Unknown day.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
UNKNOWN_DATE = dt.date(1900, 1, 1)

# Bavarian public holidays: fixed days (month, day, name) ...
FIXED_HOLIDAYS = (
    (1, 1, "Neujahr"),
    (1, 6, "Heilige Drei Koenige"),
    (5, 1, "Tag der Arbeit"),
    (8, 15, "Mariae Himmelfahrt"),
    (10, 3, "Tag der Deutschen Einheit"),
    (11, 1, "Allerheiligen"),
    (12, 25, "1. Weihnachtstag"),
    (12, 26, "2. Weihnachtstag"),
)
# ... and days relative to Western Easter Sunday (offset in days, name).
EASTER_HOLIDAYS = (
    (-2, "Karfreitag"),
    (1, "Ostermontag"),
    (39, "Christi Himmelfahrt"),
    (50, "Pfingstmontag"),
    (60, "Fronleichnam"),
)

# Validity columns of the customer dimension (history is Type 1).
VALID_FROM = dt.date(1900, 1, 1)
VALID_TO = dt.date(9999, 12, 31)

UNKNOWN_KEY = -1
