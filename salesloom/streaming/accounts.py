"""Pre-aggregation of stockist sales for streaming attribution.

An *account* is a combination of raw stockist code and period. Accounts hold totals rather than individual sales lines,
so their size does not depend on a stockist's sales volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa

KEY_COLUMNS = "stockist_code string, period_year int, period_month int"
SUMS = {
    "lines": pa.int64(),
    "quantity": pa.decimal128(38, 2),
    "amount": pa.decimal128(38, 2),
}
SUM_COLUMNS = "lines bigint, quantity decimal(38,2), amount decimal(38,2)"
MAX_BUFFERED_BATCHES = 100


def sum_by_account(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial sums per account within a task. A Spark aggregation would keep every account in the state store.

    Columns not in ``SUMS`` form the grouping key. If there are no measure columns, only the keys are emitted.
    """
    for chunk in batched(batches, MAX_BUFFERED_BATCHES):
        table = pa.Table.from_batches(chunk)
        key_cols = [name for name in table.column_names if name not in SUMS]
        measure_cols = [name for name in table.column_names if name in SUMS]
        widened = table.cast(
            pa.schema(
                {field.name: SUMS.get(field.name, field.type) for field in table.schema}
            )
        )
        sums = widened.group_by(key_cols, use_threads=False).aggregate(
            [(name, "sum") for name in measure_cols]
        )
        reordered = sums.select([*key_cols, *(f"{name}_sum" for name in measure_cols)])
        yield from reordered.rename_columns([*key_cols, *measure_cols]).to_batches()
