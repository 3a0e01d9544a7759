"""Similar place texts, against comparing all of them. The texts are made up, with slips on purpose."""

import random

from cellwise.operators.place_matches import similar_places
from tests.helpers import assert_same_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_brute_force(spark):
    draw = random.Random(3)
    stored = {f"{n} {s} {i}, {c}" for i, n in enumerate(["Hôtel Étoile", "Grand Inn", "Zur Post", "Inn"]) for s in ("Rue", "Straße") for c in ("Wien, AT", "Nice, FR")}
    stored |= {"", "ab", "abc", "Grand  INN Rue 1, Wien, AT"}
    asked = {"", "a", "xyz", "no such place at all"}
    for text in sorted(stored):
        for changes in range(5):
            letters = list(text)
            for _ in range(changes):
                at = draw.randrange(len(letters) + 1)
                letters[at : at + draw.randrange(2)] = draw.choice(["", "é", "q"])
            asked.add("".join(letters))
    points = {text: (float(i), -float(i)) for i, text in enumerate(sorted(stored))}
    folded = {text: " ".join(text.lower().split()) for text in stored | asked}
    want = []
    for text in asked:
        distance, match = min((edits(folded[text], folded[s]), s) for s in stored)
        if distance <= 3:
            want.append((text, match, distance, *points[match]))
    got = similar_places(
        spark.createDataFrame([(t,) for t in asked], "place_query string"),
        spark.createDataFrame([(t, *p) for t, p in points.items()], "place_query string, lat double, lng double"),
    )
    assert_same_rows(got, want)
