from collections import Counter
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesloom import commands
from salesloom.schemas import EMPLOYEES, MAPPING, MASTER, REP_SLOTS, SALES
from salesloom.streaming.accounts import sum_by_account
from salesloom.streaming.attribution import (
    BUCKETS,
    start_live_credit_stream,
    live_credit,
)
from salesloom.streaming.inbox import watch_inbox
from tests.support import make_arrow_table, collect_multiset, collect_by_key, org, table

# Initial (stockist code, reps) rows, including a duplicate code, a whitespace-padded code and a row with no reps.
INITIAL_MAPPING = [("S", "a"), ("S", "ab"), (" S", "c"), ("T", ""), ("U", "aab")]


def expected_totals(sales, updates):
    latest_reps = {
        code.strip(): reps for _, code, reps in sorted(updates) if code.strip()
    }
    mapping = [
        row for row in INITIAL_MAPPING if row[0].strip() not in latest_reps
    ] + list(latest_reps.items())
    row_counts, amounts = Counter(), Counter()
    for code, year, amount in sales:
        for reps in [reps for mapped_code, reps in mapping if mapped_code == code] or [
            ""
        ]:
            for rep in reps or [None]:
                row_counts[rep, code, year] += 1
                amounts[rep, code, year] += Fraction(amount or 0, len(reps) or 1)
    return Counter(
        (*key, row_counts[key], Decimal(round(amounts[key] * 10_000)).scaleb(-4))
        for key in row_counts
    )


class Inboxes:
    def __init__(self, warehouse, folder):
        self.warehouse = warehouse
        self.folder = folder
        self.sales = []
        self.updates = []
        for spec in (SALES, MASTER):
            (folder / spec.name).mkdir()

    def deliver(self, sales=(), updates=()):
        self.sales += sales
        self.updates += updates
        sales_rows = [
            {"stockist_code": code, "period_year": year, "amount": amount}
            for code, year, amount in sales
        ]
        master_rows = [
            {"row_no": row_no, "stockist_code": code}
            | {f"be_id_{n}": rep for n, rep in enumerate(reps, start=1)}
            for row_no, code, reps in updates
        ]
        file_name = f"{len(self.sales + self.updates)}.parquet"
        for spec, rows in ((SALES, sales_rows), (MASTER, master_rows)):
            pq.write_table(
                make_arrow_table(spec, rows), self.folder / spec.name / file_name
            )

    def run(self, opening=INITIAL_MAPPING):
        mapping = [
            {"stockist_code": code, **dict(zip(REP_SLOTS, reps, strict=False))}
            for code, reps in opening
        ]
        streams = [
            watch_inbox(self.warehouse.spark, str(self.folder / s.name), s.schema)
            for s in (SALES, MASTER)
        ]
        query = start_live_credit_stream(
            *streams, table(MAPPING, *mapping), self.warehouse
        )
        query.awaitTermination()
        columns = "be_emp_id", "stockist_code", "period_year", "row_count", "amount"
        assert collect_multiset(
            live_credit(self.warehouse).read(), *columns
        ) == expected_totals(self.sales, self.updates)
        return query


@pytest.fixture
def inboxes(warehouse, tmp_path):
    return Inboxes(warehouse, tmp_path)


def test_totals_are_correct_across_interleaved_batches_and_restart(
    inboxes, stop_before
):
    rng = Random(0)
    codes = ["S", " S", "T", "U", "V", "s", ""]

    def make_random_sales():
        choices = [*codes, None], [2025, 2026, None], [None, -1, 1, 10, 100]
        return [tuple(map(rng.choice, choices)) for _ in range(40)]

    inboxes.deliver(make_random_sales(), [(5, "T", "d")])
    inboxes.run()
    inboxes.deliver(
        updates=[(7, "S\t", "bcd"), (2, "T", "a"), (3, "V", "ab"), (9, " ", "a")]
    )
    inboxes.run()
    inboxes.deliver(
        make_random_sales(), [(7, "S\t", "bcd"), (6, "S", "a"), (8, "V", "")]
    )
    stop_before("live_credit")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inboxes.run()
    # A restart reuses the initial mapping from the first run and ignores the one passed in.
    inboxes.run(opening=[])


def test_batch_replay_is_idempotent(inboxes, monkeypatch):
    table_type = type(live_credit(inboxes.warehouse))
    original_replace = table_type.replace_partitions

    def fail_after_commit(*args):
        monkeypatch.undo()
        original_replace(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(table_type, "replace_partitions", fail_after_commit)
    inboxes.deliver([("S", 2026, 1)] * 30_000 + [(f"W{i}", 2026, 1) for i in range(50)])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inboxes.run()
    assert inboxes.run().lastProgress["stateOperators"][0]["numRowsTotal"] == 51

    # The replayed batch still saved its state, so a remap reattributes the sales and rewrites only one bucket.
    files_before = set(live_credit(inboxes.warehouse).read().inputFiles())
    inboxes.deliver(updates=[(1, "S", "z")])
    inboxes.run()
    assert (
        len(files_before - set(live_credit(inboxes.warehouse).read().inputFiles()))
        == 1
        < len(files_before)
    )


def test_team_sales_reflect_remap_and_transfer_without_rounding_error(
    inboxes, tmp_path
):
    def get_team_sales(output_name, teams_as="chains"):
        return collect_by_key(
            commands.live_teams(
                inboxes.warehouse, str(tmp_path / output_name), teams_as
            ),
            "emp_id",
            "amount",
        )

    employees = inboxes.warehouse.stored(EMPLOYEES)
    one_third = Decimal("0.3333")
    employees.replace(
        org(north=None, south=None, x="north", y="north", z="north", c="south")
    )
    inboxes.deliver(
        [(" S", 2026, 5), ("V", 2026, 1), ("unmapped", 2026, 7)], [(1, "V", "c")]
    )
    inboxes.run()
    assert get_team_sales("at first") == {"c": 6, "south": 6}

    inboxes.deliver(updates=[(2, "V", "xyz")])
    inboxes.run()
    rep_sales = {"c": 5, "x": one_third, "y": one_third, "z": one_third}
    assert get_team_sales("remapped") == rep_sales | {"south": 5, "north": 1}

    employees.replace(
        org(north=None, south=None, x="north", y="north", z="north", c="north")
    )
    assert get_team_sales("transferred", "ranges") == rep_sales | {"north": 6}


def test_preaggregates_skewed_stockist_to_one_row_per_period(spark):
    columns = (
        "'S' AS stockist_code",
        "string(id % 2) AS period",
        "1L AS lines",
        "1.5 AS quantity",
        "2.5 AS amount",
    )
    (sums,) = sum_by_account(
        spark.range(50_000).selectExpr(*columns).toArrow().to_batches()
    )
    assert sums["lines"].to_pylist() == [25_000, 25_000] and sums[
        "amount"
    ].to_pylist() == [62_500, 62_500]


def test_uses_native_state_operator(inboxes):
    inboxes.deliver(
        [("S", 2025, 1), ("S", 2026, 2), (" S", 2026, 3), ("U", 2026, 4)],
        [(1, "S", "xy"), (2, "V", "z")],
    )
    (state_operator,) = inboxes.run().lastProgress["stateOperators"]
    assert (state_operator["operatorName"], state_operator["numRowsTotal"]) == (
        "stateStoreSave",
        3,
    )


def test_remap_retracts_exact_amounts_from_duplicate_reps(inboxes):
    large_amount = 9_000_000_000_000_001
    inboxes.deliver(
        [(code, 2026, amount) for code in "SUV" for amount in (large_amount, 1, None)],
        [(1, "V", "aab")],
    )
    inboxes.run()
    inboxes.deliver([("V", 2026, 2)], [(2, "S", "xyz"), (3, "U", "xxy"), (4, "V", "z")])
    assert "InPandas" not in inboxes.run()._jsq.explainInternal(False)


def test_growing_totals_split_into_more_files_and_remain_correct(inboxes, monkeypatch):
    def count_files():
        return len(live_credit(inboxes.warehouse).read().inputFiles())

    monkeypatch.setattr("salesloom.streaming.attribution.TASK_ROWS", 4, raising=False)
    sales = [(f"W{i}", 2026, i) for i in range(50)] + [
        ("S", 2026, 9_000_000_000_000_001)
    ] * 2
    inboxes.deliver(sales)
    inboxes.run()
    initial_file_count = count_files()
    inboxes.deliver(sales, [(1, "W7", "xyz"), (2, "S", "z")])
    plan = inboxes.run()._jsq.explainInternal(False)
    assert initial_file_count <= BUCKETS < count_files() and "json" not in plan.lower()
