from collections import Counter
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from salesloom.operators.rounding import round_shares, find_rounding_violations
from salesloom.plans.targets import round_target_shares
from salesloom.schemas import MONTH_COLUMNS, SHEET_SLOTS, TARGET_SHEET
from salesloom.sources.scratch import materialize
from salesloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, table


def assert_controlled_rounding(shares, sheet):
    """Assert that every share and marginal total has an error below one rounding unit, using exact fractions."""
    errors = Counter()
    expected_assignments = Counter()

    def accumulate_error(row_no, slot, month, value, units):
        for margin in {(slot, month), (slot, None), (None, month), (None, None)}:
            errors.update(
                {
                    (row_no, *margin, "value"): value * 10_000,
                    (row_no, *margin, "units"): units,
                }
            )

    for row in sheet.filter("hq_code IS NOT NULL").collect():
        slots = {
            n: row[name].strip()
            for n, name in enumerate(SHEET_SLOTS, start=1)
            if (row[name] or "").strip()
        }
        manager = row.manager_emp_id and row.manager_emp_id.strip()
        divisor = max(len(slots), int(row.no_of_bes or 0), 1)
        weights = dict.fromkeys(slots, 1) | (
            {0: divisor - len(slots)} if divisor > len(slots) else {}
        )
        for slot, weight in weights.items():
            for month, columns in enumerate(MONTH_COLUMNS, start=1):
                accumulate_error(
                    row.row_no,
                    slot,
                    month,
                    *(-Fraction(row[name] or 0) * weight / divisor for name in columns),
                )
                assignee = (
                    manager
                    if slots.get(slot, "").upper() == "VACANT"
                    else slots.get(slot)
                )
                expected_assignments[row.row_no, slot, month, assignee] += 1
    share_rows = shares.collect()
    for row in share_rows:
        accumulate_error(
            row.row_no, row.slot, row.month_num, Fraction(row.val_share), row.unit_share
        )
    assert Counter(row[:4] for row in share_rows) == expected_assignments
    assert max(map(abs, errors.values())) < 1


def make_target_sheet_row(units, **staffing):
    return {"hq_code": "H", **{name: units for _, name in MONTH_COLUMNS}, **staffing}


def test_rounds_fractional_negative_and_large_targets_with_random_staffing():
    rng = Random(0)

    def make_random_target():
        unscaled = rng.choice(
            [
                rng.randint(-30_000, 30_000),
                5000,
                9999,
                10**18 - 1,
                rng.randint(0, 9) * 10_000,
            ]
        )
        return rng.choice([None, *[Decimal(unscaled).scaleb(-4)] * 9])

    def make_random_row():
        slots = {
            name: rng.choice([None, " ", "a", " b", "vacant"]) for name in SHEET_SLOTS
        }
        declared_rep_count = rng.choice([None, -1, 0, 1, 2, 2.9, 3, 4, 5, 7, 10**15])
        targets = {
            name: make_random_target() for pair in MONTH_COLUMNS for name in pair
        }
        territory = {
            "hq_code": rng.choice([None, *"HHHH"]),
            "manager_emp_id": "m ",
            "no_of_bes": declared_rep_count,
        }
        return territory | slots | targets

    sheet = table(TARGET_SHEET, *(make_random_row() for _ in range(600)))
    assert (
        "Exchange"
        not in round_shares(sheet)._jdf.queryExecution().executedPlan().toString()
    )
    shares = materialize(round_shares(sheet), "shares")
    assert_controlled_rounding(shares, sheet)
    assert find_rounding_violations(shares, sheet).isEmpty()
    assert collect_multiset(round_shares(sheet.repartition(5))) == collect_multiset(
        shares
    )


def test_single_monthly_unit_is_allocated_round_robin_across_reps():
    shares = round_shares(
        table(
            TARGET_SHEET,
            make_target_sheet_row(1, emp_id_1="a", emp_id_2="b", emp_id_3="c"),
        )
    )
    assert [
        row.emp_id
        for row in shares.filter("unit_share != 0").orderBy("month_num").collect()
    ] == list("bca" * 4)


def test_validation_flags_round_to_nearest_and_missing_share():
    sheet = table(
        TARGET_SHEET,
        make_target_sheet_row(1, emp_id_1="a", emp_id_2="b"),
        make_target_sheet_row(0, emp_id_1="a"),
    )
    invalid_shares = (
        round_shares(sheet)
        .withColumn("unit_share", F.expr("2L - row_no"))
        .filter("row_no = 1 OR month_num > 1")
    )
    assert set(collect_multiset(find_rounding_violations(invalid_shares, sheet))) == {
        *((1, None, month) for month in [None, *range(1, 13)]),
        *((1, slot, None) for slot in (1, 2)),
        *((2, slot, month) for slot in (1, None) for month in (1, None)),
    }


def test_sample_sheet_satisfies_controlled_rounding(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    shares = round_target_shares(spark, data_dir)
    assert shares.dtypes[-2:] == [
        ("unit_share", "bigint"),
        ("val_share", "decimal(18,4)"),
    ]
    assert_controlled_rounding(shares, Warehouse(spark, data_dir).read(TARGET_SHEET))
