"""Month-end release: apply four uploads and publish team figures only after all of them succeed.

Stored tables are versioned. A release records their baseline versions first, then writes a completion marker after each
upload. An interrupted run therefore resumes at the next upload and still compares against the original baseline.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS, has_period
from salesloom.functions.money import LAKH, SHARE_SUM_TYPE, to_currency, total
from salesloom.jobs.edits import apply_edit_log
from salesloom.jobs.mapping import refresh_mapping
from salesloom.jobs.sales import reload_periods
from salesloom.jobs.targets import refresh_targets
from salesloom.operators.attribution import aggregate_personal_sales, from_parts_rounded
from salesloom.operators.hierarchy import management_chains, roll_up
from salesloom.operators.keyed import project, summarize
from salesloom.operators.performance import aggregate_personal_targets
from salesloom.parallel import run_concurrently
from salesloom.schemas import (
    EDIT_LOG,
    EMPLOYEES,
    MAPPING,
    MAPPING_FROM_MASTER,
    REPORT_ROWS,
    SALES,
    TARGET_SHEET,
    TARGETS,
    require_columns,
)
from salesloom.sources.files import Folder
from salesloom.sources.scratch import materialize
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse

RELEASE_TABLES = (EMPLOYEES, MAPPING, TARGETS, SALES)
BASELINE_FILE = "started_from.json"

Tables = Mapping[str, DataFrame]


class Uploads(NamedTuple):
    """Release inputs: the edit log, the master sheet, a fiscal year's target sheet and raw sales reports for ``periods``."""

    edit_log: DataFrame
    master: DataFrame
    target_sheet: DataFrame
    report_rows: DataFrame
    fiscal_year: int
    periods: Sequence[tuple[int, int]]

    def check(self) -> None:
        require_columns(self.edit_log, EDIT_LOG.columns, "the edit log")
        require_columns(
            self.master, ["row_no", *MAPPING_FROM_MASTER.values()], "the mapping master"
        )
        require_columns(
            self.target_sheet,
            [c for c in TARGET_SHEET.columns if c != "manager_name"],
            "the target sheet",
        )
        require_columns(self.report_rows, REPORT_ROWS.columns, "the reports")


def run_release(
    warehouse: Warehouse,
    uploads: Uploads,
    output: Warehouse,
    by: str,
    released_at: datetime,
    target_scale: int = LAKH,
) -> StoredTable:
    """Update the employees, mapping, targets and sales tables in that order, then publish ``team_figures``.

    ``released_at`` identifies the release. If an upload is missing a column, the release fails before any write. Invalid
    edits and report rows are quarantined as in the standalone jobs. No other job may modify the four tables concurrently.
    """
    uploads.check()
    tables = run_concurrently(
        warehouse.spark, *(partial(warehouse.table, spec) for spec in RELEASE_TABLES)
    )
    tables = {
        spec.name: table for spec, table in zip(RELEASE_TABLES, tables, strict=True)
    }
    progress = Folder(
        output.spark, f"{output.path}/releases/{released_at:%Y%m%dT%H%M%S}"
    )
    if not progress.exists(BASELINE_FILE):
        progress.publish_text(
            BASELINE_FILE,
            json.dumps(
                {name: table.version().number for name, table in tables.items()}
            ),
        )

    steps = {
        EMPLOYEES.name: lambda: apply_edit_log(warehouse, EMPLOYEES, uploads.edit_log),
        MAPPING.name: lambda: refresh_mapping(warehouse, uploads.master),
        TARGETS.name: lambda: refresh_targets(
            warehouse,
            uploads.target_sheet,
            warehouse.read(EMPLOYEES),
            uploads.fiscal_year,
        ),
        SALES.name: lambda: reload_periods(
            warehouse, uploads.report_rows, uploads.periods, by, released_at
        ),
    }
    for name, step in steps.items():
        if not progress.exists(name):
            progress.publish_text(name, str(step().version().number))

    baseline_versions = json.loads(progress.read_text(BASELINE_FILE))
    before = {
        name: table.read_version(baseline_versions[name])
        for name, table in tables.items()
    }
    after = {
        name: table.read_version(int(progress.read_text(name)))
        for name, table in tables.items()
    }
    team_figures = output.derived("team_figures")
    team_figures.replace(
        explain_changes(before, after, target_scale),
        JobStep(f"release at {released_at.isoformat()}"),
    )
    return team_figures


def explain_changes(
    before: Tables, after: Tables, target_scale: int = LAKH
) -> DataFrame:
    """Return each team's monthly sales and target before and after, with each table's contribution to the change.

    Table changes are applied in release order. Each version of the sales table is scanned once, and all five states
    are rolled up from per-employee totals.
    """

    def aggregate_stockist_sales(tables: Tables) -> DataFrame:
        totals = summarize(
            tables[SALES.name].filter(has_period()),
            ["stockist_code", *PERIOD_COLUMNS],
            amount=total("amount"),
        )
        return materialize(totals, "stockist-sales")

    old_sales, new_sales, old_chains, new_chains = run_concurrently(
        before[SALES.name].sparkSession,
        *(partial(aggregate_stockist_sales, tables) for tables in (before, after)),
        *(
            partial(management_chains, tables[EMPLOYEES.name])
            for tables in (before, after)
        ),
    )
    metric_dfs = {
        "old_sales": aggregate_personal_sales(
            old_sales, before[MAPPING.name], PERIOD_COLUMNS
        ),
        "remapped_sales": aggregate_personal_sales(
            old_sales, after[MAPPING.name], PERIOD_COLUMNS
        ),
        "new_sales": aggregate_personal_sales(
            new_sales, after[MAPPING.name], PERIOD_COLUMNS
        ),
        "old_target": aggregate_personal_targets(before[TARGETS.name]).drop(
            "unit_target"
        ),
        "new_target": aggregate_personal_targets(after[TARGETS.name]).drop(
            "unit_target"
        ),
    }
    key_columns = ["emp_id", *PERIOD_COLUMNS]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    all_metrics = reduce(
        union_by_name, (df.toDF(*key_columns, name) for name, df in metric_dfs.items())
    )
    metric_aggs = {name: F.sum(name) for name in metric_dfs}
    emp_totals = materialize(
        summarize(all_metrics, key_columns, **metric_aggs), "personal-figures"
    )
    baseline_aggs = {
        "first_sales": F.sum("old_sales"),
        "first_target": F.sum("old_target"),
    }
    old_teams = roll_up(
        emp_totals.dropna("all", subset=["old_sales", "old_target"]),
        old_chains,
        PERIOD_COLUMNS,
        **baseline_aggs,
    )
    all_teams = union_by_name(
        old_teams, roll_up(emp_totals, new_chains, PERIOD_COLUMNS, **metric_aggs)
    )
    sales_exprs = {
        "sales_before": "first_sales",
        "sales_by_employees": "old_sales - first_sales",
        "sales_by_mapping": "remapped_sales - old_sales",
        "sales_by_reload": "new_sales - remapped_sales",
        "sales_after": "new_sales",
    }
    target_exprs = {
        "target_before": "first_target",
        "target_by_employees": "old_target - first_target",
        "target_by_refresh": "new_target - old_target",
        "target_after": "new_target",
    }
    # Cast targets to a narrower decimal first, since subtracting maximum-precision decimals would lose the last digit.
    team_aggs = {
        n: total(n).cast(SHARE_SUM_TYPE) if n.endswith("target") else total(n)
        for n in (*baseline_aggs, *metric_dfs)
    }
    return project(
        summarize(all_teams, key_columns, **team_aggs),
        *key_columns,
        **{
            name: from_parts_rounded(F.expr(expr)) for name, expr in sales_exprs.items()
        },
        **{
            name: to_currency(F.expr(expr), target_scale)
            for name, expr in target_exprs.items()
        },
    )
