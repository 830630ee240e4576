"""Tests for matching permits to places by fuzzy name matching."""

import random

import pytest
from plumbline.operators import fuzzy
from tests.support import make_df, make_permit, collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_matching_agrees_with_brute_force(max_distance):
    rng = random.Random(max_distance)
    alphabet = "AB É𝄞"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [1, 2, 3, 5, 8, 20, *range(37, 45), 90] * 3
    places = sorted(
        {
            (rng.choice("12"), "".join(rng.choices(alphabet, k=length)))
            for length in lengths
        }
    )
    jurisdictions = sorted(
        {(state, add_typos(place)) for state, place in places * 6} | {("3", "A")}
    )

    def find_closest_place(state, name):
        candidates = [
            place
            for place_state, place in places
            if place_state == state and abs(len(place) - len(name)) <= max_distance
        ]
        distance, place = min(
            [(edit_distance(name, place), place) for place in candidates],
            default=(99, None),
        )
        return (place, distance) if distance <= max_distance else (None, None)

    matched_df = fuzzy.match_closest_places(
        make_df("state_fips string, jurisdiction string", jurisdictions),
        make_df("state_fips string, place string", places),
        max_distance,
    )
    assert collect_sorted_rows(matched_df) == [
        (*jurisdiction, *find_closest_place(*jurisdiction))
        for jurisdiction in jurisdictions
    ]
