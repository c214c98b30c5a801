"""Test fuzzy name matching and connected components against brute-force implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from salesloom.operators import names
from salesloom.operators.components import find_connected_components
from salesloom.schemas import MASTER
from tests.support import collect_multiset, make_df, collect_by_key, table


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(previous[j] + (a != b), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(rng: Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", "A", "B"])
            + name[position + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize(
    "stems",
    [
        pytest.param(
            ["A", "AB", "BAB", "ABBA", "BBAAB", "ABABAB"],
            id="short names, all pieces crowded",
        ),
        pytest.param(
            [f"{n:03}PHARMA" for n in range(0, 1000, 7)], id="a crowded ending"
        ),
        pytest.param(
            ["ASHAMEDICALHALL", "KRISHNADRUGHOUSE", "NEWLIFECHEMISTS99"],
            id="no piece crowded",
        ),
    ],
)
def test_finds_each_similar_pair_exactly_once(stems):
    rng = Random(3)
    stockists = [
        (f"S{n:03}", rng.choice("HHHK"), add_typos(rng, rng.choice(stems)))
        for n in range(220)
    ]
    expected = [
        (hq_a, code_a, code_b, distance)
        for (code_a, hq_a, name_a), (code_b, hq_b, name_b) in combinations(stockists, 2)
        if hq_a == hq_b
        and name_a
        and name_b
        and (distance := edit_distance(name_a, name_b)) <= 2
    ]
    rows = [
        {"stockist_code": code, "hq_code": hq, "stockist_name": f"{name.lower()} é."}
        for code, hq, name in stockists
    ]
    assert expected and collect_multiset(
        names.find_similar_stockists(table(MASTER, *rows))
    ) == Counter(expected)


def test_salting_duplicate_names_preserves_all_pairs(monkeypatch):
    monkeypatch.setattr(names, "NAMESAKES_PER_TASK", 3)
    rows = [
        {
            "stockist_code": f"S{n}",
            "hq_code": "H",
            "stockist_name": "Asha" + "s" * (n % 2),
        }
        for n in range(20)
    ]
    assert collect_multiset(
        names.find_similar_stockists(table(MASTER, *rows)), "distance"
    ) == {(0,): 90, (1,): 100}


def random_pairs(count: int) -> list[tuple[str, str]]:
    rng = Random(4)
    return [(f"N{rng.randrange(80)}", f"N{rng.randrange(80)}") for _ in range(count)]


def shuffled_chain(length: int) -> list[tuple[str, str]]:
    order = Random(1).sample(range(length), length)
    return [
        (f"N{member}", f"N{position + offset}")
        for position, member in enumerate(order)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param(shuffled_chain(150), id="a long chain"),
        pytest.param(random_pairs(100), id="random"),
        pytest.param(
            [(f"N{n}", "hub") for n in range(50)] * 2 + [("alone", "own")], id="a hub"
        ),
    ],
)
def test_connected_components_match_sequential_merge(pairs):
    components: list[tuple[set, set]] = []
    for member, link in pairs:
        overlapping = [
            component
            for component in components
            if member in component[0] or link in component[1]
        ]
        merged = (
            {member}.union(*(c[0] for c in overlapping)),
            {link}.union(*(c[1] for c in overlapping)),
        )
        components = [
            component for component in components if component not in overlapping
        ] + [merged]
    result = find_connected_components(
        make_df(who=[p[0] for p in pairs], shares=[p[1] for p in pairs]),
        "who",
        "shares",
    )
    assert collect_by_key(result, "who", "group_id", "members", "links") == {
        member: (min(members), len(members), len(links))
        for members, links in components
        for member in members
    }
