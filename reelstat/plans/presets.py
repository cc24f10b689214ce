"""Catalog column names, placeholders and the three cleaning recipes.

DESCRIPTIVE prepares the catalog for profiling and description, ANALYTIC for the ranking and
trend analyses, MINIMAL for the benchmarked genre query. They differ on purpose: placeholders,
whether parsed nulls become zero, range checks and which columns survive.
"""

from __future__ import annotations

from reelstat.operators.cleaning import CleaningSpec

# The eleven catalog columns of a raw export, in file order.
CATALOG_COLUMNS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)

NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")
REQUIRED_COLUMNS = ("movie_id", "title", "year", "rating_score")

# Placeholders written into missing text fields: "unknown" and "no synopsis yet" in the
# catalog's own language for descriptive cleaning, and "Unknown" for analytic cleaning.
UNKNOWN_ZH = "未知"
NO_SUMMARY_ZH = "暂无简介"
UNKNOWN_EN = "Unknown"

NUMBER_TYPES = {"year": "int", "rating_count": "bigint", "collect_count": "bigint"}

YEAR_RANGE = (1880, 2030)
SCORE_RANGE = (0.0, 10.0)
MIN_VOTES = 1000

DESCRIPTIVE = CleaningSpec(
    required=REQUIRED_COLUMNS,
    defaults={
        "original_title": UNKNOWN_ZH,
        "genres": UNKNOWN_ZH,
        "countries": UNKNOWN_ZH,
        "directors": UNKNOWN_ZH,
        "summary": NO_SUMMARY_ZH,
    },
    whole_numbers=NUMBER_TYPES,
    reals=("rating_score",),
    output=CATALOG_COLUMNS,
)

ANALYTIC = CleaningSpec(
    required=REQUIRED_COLUMNS,
    defaults={"genres": UNKNOWN_EN, "countries": UNKNOWN_EN, "directors": UNKNOWN_EN},
    whole_numbers=NUMBER_TYPES,
    reals=("rating_score",),
    zero_if_null=("rating_count", "collect_count"),
    parsed_required={"year": "bad_year", "rating_score": "bad_score"},
    ranges={"year": YEAR_RANGE, "rating_score": SCORE_RANGE},
    range_reasons={"year": "year_out_of_range", "rating_score": "score_out_of_range"},
    output=CATALOG_COLUMNS,
)

MINIMAL = CleaningSpec(
    required=("movie_id", "rating_score", "genres"),
    reals=("rating_score",),
    parsed_required={"rating_score": "bad_score"},
    output=("movie_id", "rating_score", "genres"),
)
