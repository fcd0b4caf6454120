"""Fixed values of the watchlist procedure and defaults of its parameters."""

from __future__ import annotations

# The actor written into audit columns by automated runs.
ACTOR = "System Admin"

# Group that holds the ownership and control list.
OWNERSHIP_GROUP = 27

# Default group of the main list.
MAIN_GROUP = 1

# Source label written on inserted ownership rows.
OWNERSHIP_SOURCE = "Sanctions Control Ownership"

# Entry flag written on inserted and updated rows.
ENTER_FLAG = "D"

# The eight ownership and control categories, exactly as the vendor spells them.
# Two of them contain an en dash (U+2013); spellings with a hyphen do not count.
OWNERSHIP_CATEGORIES = (
    "OFAC Related - Majority Owned",
    "OFAC Related – Control",
    "OFAC - Regional Sanctions Related - Majority Owned",
    "OFAC - Regional Sanctions Related - Control",
    "EU Related - Majority Owned",
    "EU Related - Control",
    "EU - Regional Sanctions Related - Majority Owned",
    "EU - Regional Sanctions Related – Control",
)

# Alias subtype of original-script names, which the ownership list leaves out.
ORIGINAL_SCRIPT_SUBTYPE = "OSN"

# Joined references of this many characters or more are replaced by the notice.
REFERENCE_LIMIT = 400

# Sentence stored instead of an overlong joined reference.
REFERENCE_NOTICE = "Visit the Dow Jones for further information"

# Staging widths: names and main addresses longer than these are rejected.
NAME_WIDTH = 350
ADDRESS_WIDTH = 400
CITY_WIDTH = 100
COUNTRY_WIDTH = 100
IDENT_NUMBER_WIDTH = 44

# Widths of all columns that the candidates of a list are staged in.  An ownership candidate's address is its reference.
STAGING_WIDTHS = {"name": NAME_WIDTH, "updated_date": 8, "address": ADDRESS_WIDTH, "city": 200, "country": 100,
                  "ident_type": 2, "ident_number": IDENT_NUMBER_WIDTH, "dob": 8, "gender": 7}

# Settings lookups in sys_params.
MASK_MODULE, MASK_KEY = "WL", "ALT_STR_MASK"
IDENT_MODULE, IDENT_KEY = "IDENT", "OTHER_METHOD"

# Feed date type that holds birth dates.
BIRTH_DATE_TYPE = "Date of Birth"

# Default clock and zone of a sync run (UTC wall clock and the local zone).
DEFAULT_RUN_TS = "2026-07-01 00:00:00"
DEFAULT_ZONE = "Asia/Taipei"

# Marker phrases of false hits in message bodies (exact, case-sensitive).
FALSE_HIT_MARKERS = ("False Hit", "false hit", "Not Match")

# Message type searched by the recent-screenings investigation.
PACS008 = "pacs.008"

# Default cut-offs and size of the investigations.
RECENT_SINCE = "2026-06-15 00:00:00"
SEARCH_SINCE = "2026-06-20 00:00:00"
RECENT_LIMIT = 100
