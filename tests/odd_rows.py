"""Synthetic edge-case rows appended to the standard test tables."""

from datetime import UTC, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)

LONG_WORD = "pneumonoultramicroscopicsilicovolcanoconiosis"

MOVIES = [
    (-1, "Zero Hour", "Drama|Drama||War"),
    (-5, "Zero Hour", ""),
    (0, "", "No group"),
    (-2, "", None),
    (-3, None, "|"),
    (-4, "No group", "Drama"),
    (LARGEST, f"  The  {LONG_WORD} ", "it's $odd {label}\\"),
    (SMALLEST, "K.R. Dal's Rivo-Bou 41,000 (1999)", "Comedy"),
    (-10, "Amélie Amélie 𝒜𝒷𝒸𝒹 🌙 xxxxabc", "Romance"),
    (-11, "?!", "🌙"),
    (-12, "ha " * 400 + "_" * 3000, "￮"),
    (-15, "Loneword", "Western"),
]

RATINGS = [
    (-1, -1, 4.0, 10),
    (-1, -1, INFINITY, 5),
    (-1, -5, -2.0, None),
    (-1, 7, 100.0, 0),
    (-1, -4, 1.25, -86_401),
    (-2, -1, 0.0, 1),
    (-3, -2, 3.0, 1),
    (-4, -999, 3.0, 1),
    (-6, 0, NAN, 1),
    (None, -3, 2.0, 1),
    (None, -3, -INFINITY, 2),
    (LARGEST, LARGEST, 5.0, LARGEST),
    (LARGEST, -3, 5.0, 3),
    (SMALLEST, SMALLEST, 0.5, SMALLEST),
    (SMALLEST, -10, 0.5, 3),
]

MOVIE_LINES = [
    None,
    " ",
    '"movieId",title,genres',
    '-1,"",""',
    '-5,Zero Hour,""',
    '" -999.0 "," Say ""When"", \\ ",A||A ',
    '-20,Half "quoted",Drama',
    '-21,"Closed" late,Drama',
    '-22,"",",",',
    "+23,Plus,Drama",
    "-24.00,Two zeros,Drama",
    "٣,Other digits,Drama",
    "9223372036854775808,Too large,Drama",
    "\t-25,Tab,Drama",
    "-26,Nothing yet,Drama",
    "-26,Tohre,Drama",
    "-26,Thore again,Drama",
    '-27,"' + '""' * 5000 + '",Drama',
]

RATING_LINES = [
    None,
    ",,,",
    ",-1,,",
    '"",-26," 4.5 ",""',
    "-1,-5,NaN,12.0",
    "-1,-5,nan,1",
    "-1,-5,Infinity,1",
    "-1,-5,.5,1",
    "-1,-5,4.,1",
    "-1,-5,1e2,1",
    "NaN,-5,1,1",
    '-1, "-5",1,1',
    "-9223372036854775808.0,9223372036854775807,-007.50,-0",
    "-1,-5,1,99999999999999999999",
]

FEED = [
    (-1, -1, 2.0, 100),
    (-1, -1, 3.0, 100),
    (-1, -1, 1.0, 99),
    (-2, -1, None, 5),
    (-3, -1, INFINITY, 5),
    (-50, -1, NAN, -1),
    (-50, -5, 3.0, -1),
    (-51, -999, 3.0, -86_400),
]

PATCHES = [
    (-1, -5, "cluster_mean", -40.0),
    (-1, -5, "predicted_rating", -0.3),
    (-1, -1, "predicted_rating", 2.0),
    (-1, -1, "predicted_rating", -INFINITY),
    (-60, -15, "cluster_mean", None),
    (-61, -998, "predicted_rating", 0.0),
    (-1, 7, "rating", 1.0),
    (-62, 7, " cluster_mean", 1.0),
]

SEARCHES = [
    ("zero hour", -1),
    ("HOUR zreo", -2),
    ("hour", None),
    (" hour", None),
    ("the of a", 0),
    (LONG_WORD[1] + LONG_WORD[0] + LONG_WORD[2:-1], LARGEST),
    ("amelie 𝒜𝒸𝒷𝒹", SMALLEST),
    ("xxxxca", -1),
    ("_" * 3001, -77),
    ("ha " * 300, -1),
    ("loneword", -60),
    ("🌙", -1),
]

_FIRST_ID = 10**12

_HALF_HOUR = timedelta(minutes=30)
_INSTANT = timedelta(microseconds=1)
CLICKS = [
    (_FIRST_ID, -5, "Play", NOON),
    (_FIRST_ID, -1, "play", NOON),
    (_FIRST_ID, -3, None, NOON + _HALF_HOUR),
    (_FIRST_ID + 1, -1, "play", NOON + _HALF_HOUR + _INSTANT),
    (_FIRST_ID + 1, 0, "click", NOON - _INSTANT),
    (_FIRST_ID + 2, -997, "click", NOON),
    (_FIRST_ID + 11, LARGEST, "play", NOON),
    (-1, -1, "play", NOON),
]


def _with_row_ids(rows, *trailing_values):
    return [(_FIRST_ID + i, *row, *trailing_values) for i, row in enumerate(rows)]


ROWS = {
    "movies": MOVIES,
    "ratings": _with_row_ids(RATINGS),
    "movie_lines": _with_row_ids(("odd, file.csv", line) for line in MOVIE_LINES),
    "rating_lines": _with_row_ids(("", line) for line in RATING_LINES),
    "rating_feed": _with_row_ids(FEED, NOON) * 2,
    "signal_patches": _with_row_ids(PATCHES) * 2,
    "search_requests": _with_row_ids(SEARCHES, NOON),
    "search_clicks": _with_row_ids(CLICKS) * 2,
    "saved_searches": _with_row_ids(SEARCHES),
}
