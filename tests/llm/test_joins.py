from collections import Counter

import pytest

from salesloom.llm import joins
from tests.llm.corpus import make_df
from tests.support import collect_multiset


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(monkeypatch, as_if_large, how):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = [1] * 50 + [2, 2, 3, 3, 4, 5, None]
    df = make_df(enumerate(keys), "n long, key long")
    groups_df = make_df([(1, 50), (2, 2), (3, 2), (4, 1)], "key long, size long")
    assert collect_multiset(
        joins.join_skewed_groups(df, groups_df, "key", "size", how)
    ) == collect_multiset(df.join(groups_df, "key", how))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(
    monkeypatch, as_if_large, how
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    ids = [*range(-1000, 1000), 7, 8, None, -(2**63)]
    df = make_df(
        [(key, "theirs", "theirs") for key in ids], "key long, word string, bits string"
    )
    keys_df = make_df([(key,) for key in [*range(-700, 1100, 7), 7, None]], "key int")
    filtered_df = joins.filter_by_keys(df, keys_df, how)
    assert (
        collect_multiset(filtered_df) == collect_multiset(df.join(keys_df, "key", how))
        and filtered_df.columns == df.columns
    )
    plan = filtered_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index(
        "BroadcastHashJoin"
    ), "the filter must feed the shuffled join"


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    monkeypatch, as_if_large, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "KEYS_PER_WORD", 1)
    df = make_df([(1,), (2,), (None,)], "key long")
    keys_df = make_df([(2,), (7,)], "key long")
    unmatched_df = joins.filter_by_keys(df, keys_df, "left_anti")
    assert collect_multiset(joins.filter_by_keys(df, keys_df)) == Counter(
        [(2,)]
    ) and collect_multiset(unmatched_df) == Counter([(1,), (None,)])
    assert (
        "Broadcast" in unmatched_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
