"""A small synthetic dataset covering a duplicate title, an unrated movie, an unknown movie ID and user ID 0."""

from tests.odd_rows import NOON

MOVIES = [
    (1, "Toy Story (1995)", "Animation|Comedy"),
    (2, "Toy Story 2 (1999)", "Animation|Comedy"),
    (3, "Storm (2005)", "Drama"),
    (4, "Storm (2005)", "Action|Drama"),
    (5, "Blow-Up (1966)", "Drama|Mystery"),
    (6, "Boy Meets Boy (2008)", "(no genres listed)"),
]

RATINGS = [
    (0, 1, 4.0),
    (0, 3, 2.0),
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 3, 4.5),
    (2, 4, 3.5),
    (2, 5, 5.0),
    (3, 5, 4.0),
    (3, 99, 1.0),
]

REQUESTS = [
    (1, "story", None),
    (2, "STROY", None),
    (3, "toy", None),
    (4, "up", None),
    (5, "toy story", None),
    (6, "toy story", 42),
    (7, "Story TOY", 1),
    (8, None, 1),
]

ROWS = {
    "movies": MOVIES,
    "ratings": [(line_no, *row, 1000 + line_no) for line_no, row in enumerate(RATINGS)],
    "search_requests": [(*row, NOON) for row in REQUESTS],
}
