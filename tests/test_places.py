import random

import pytest

from caselake.operators.places import match_municipalities
from caselake.session import create_local_df
from tests.builders import values

PLACE_SCHEMA = "ciudad_municipio_nom string, departamento_nom string"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_best_match_brute_force(row, reference_places, max_edits):
    name = row["ciudad_municipio_nom"]
    department = row["departamento_nom"]
    ranked = sorted(
        (
            edit_distance(name, place["ciudad_municipio_nom"]),
            place["departamento_nom"] != department,
            place["ciudad_municipio"],
        )
        for place in reference_places
    )
    edits, _, code = ranked[0]
    if not name or edits > max_edits:
        return None, None, None
    return code, edits, ranked[0][:2] == ranked[1][:2]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def make_place(departments):
        name = "".join(rng.choices("ABC", k=rng.randrange(11)))
        return {
            "ciudad_municipio_nom": name,
            "departamento_nom": rng.choice(departments),
        }

    reference_places = [
        {"ciudad_municipio": str(code), **make_place("XY")} for code in range(40)
    ]
    input_rows = [
        {"id": row_id, **make_place(["X", "Y", None])} for row_id in range(600)
    ]
    matched_df = match_municipalities(
        create_local_df(spark, input_rows, f"id int, {PLACE_SCHEMA}"),
        create_local_df(
            spark, reference_places, f"ciudad_municipio string, {PLACE_SCHEMA}"
        ),
        max_edits,
    )
    assert values(matched_df, "id", "ciudad_municipio", "edits", "ambiguous") == [
        (row["id"], *find_best_match_brute_force(row, reference_places, max_edits))
        for row in input_rows
    ]
