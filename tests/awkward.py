"""Generate a small synthetic warehouse of edge-case test data.

Values are sampled from short lists, so nulls, blanks, padding, duplicates, ties, cycles and zero sums all occur often.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from salesloom import schemas
from salesloom.functions.fiscal import MONTH_NAMES
from salesloom.operators.sheets import TARGET_SHEET_NAME
from tests.support import (
    SALES_HEADER,
    make_arrow_table,
    make_cell,
    sheet_xml,
    make_workbook,
)

MANAGERS = {
    **{
        "E1": "BOARD",
        "E2": "E1",
        "E3": "E2",
        "E9": "E3",
        "E10": "E3",
        " E9": "E2",
        "e3": "E1",
        "E11": "E10",
    },
    **{
        "E4": "E5",
        "E5": "E6",
        "E6": "E4",
        "E0": "E5",
        "E7": "E7",
        "E8": None,
        "E12": "GONE",
        "": "E1",
    },
}
PEOPLE = [
    *MANAGERS,
    "E3",
    "E9",
    "E10",
    "GONE",
    "VACANT",
    " vacant ",
    "E10\t",
    " ",
    "\t",
    None,
    None,
    None,
]
BLANKS = [None, None, "", " ", "\t"]
STOCKISTS = [
    "S1",
    "S1",
    "S1",
    "S2",
    "S3",
    "S4",
    "S5",
    "S10",
    " S2",
    "S3\xa0",
    "s1",
    "",
    " ",
    None,
]
RARE_STOCKISTS = [
    "U1",
    "U2",
    " U2",
    "U3",
    "U4",
    "U5",
    "N1",
    "N2",
    "N3",
    "Ü0",
    "\N{PILL}",
    "\N{FULLWIDTH TILDE}",
]
HQS = ["H1", "H1", "H2", "H3", " H2", "h1", "", None]
HQ_NAMES = [
    "Malda",
    "MALDA ",
    "malda (Vacant BE 1)",
    "Pune",
    "Pune",
    "H1",
    "Süd",
    "SÜD",
    "",
    None,
]
NAMES = ["Asha Medical", "ASHA-MEDICALS", "Usha Medical", "A", "AB", "बी"]
NAMES += ['say "hi", \\n', "two\nlines", " x ", "", None]
PRODUCTS = ["P1", "P1", "P2", "P3", "P4", "P5", "P9", None]
YEARS = [2024, 2025, 2026, 2026, 2026, None]
MONTHS = [1, 1, 2, 9, 10, 12, 0, 13, None]
NUMBERS = [
    "0",
    "1",
    "1",
    "-1",
    "3",
    "9",
    "0.01",
    "10",
    "-10",
    "100.10",
    "500",
    "1234567.89",
    None,
]
DAYS = [date(2026, m, 28) for m in (1, 3, 4, 4, 5, 7, 9, 10)] + [
    date(2025, 4, 1),
    date(2025, 12, 31),
    None,
]
STAMPS = [
    *(
        datetime(2026, 5, 3, 14, 7),
        datetime(2026, 5, 3, 14, 7, 59, 999_999),
        datetime(2026, 5, 3, 14, 8),
    ),
    *(
        datetime(2026, 3, 8, 2, 30, 1),
        datetime(2026, 3, 8, 3, 30, 1),
        datetime(1969, 12, 31, 23, 59, 30),
        None,
    ),
]
DATE_CELLS = [
    *DAYS,
    "2026-4-5",
    "2026-04-09T10:00",
    "2026-4-5 10:00",
    "2026-02-30",
    "05/04/2026",
    " 2026-04-05",
    46117,
]
AMOUNT_CELLS = [
    5,
    5,
    -5,
    0,
    12.345,
    50500,
    "0",
    "1,200.50",
    " 7 ",
    ".5",
    "+3.",
    "1e3",
    "(75.00)",
    "N/A",
    "",
    " ",
    None,
]
HEADERS = [
    [
        "Date",
        "BillNo",
        "STOCKIST CODE ",
        "Stockist Name",
        "HQ Name",
        "HQ Code",
        "Product Code",
        "Net Amt",
        "Quantity",
    ],
    ["distributor_code", "stockist_code", "hq_code", "bill_date", "qty", "net_value"],
    [
        "Distributor Code",
        "Order Date",
        " HQ ",
        "Stockist Code",
        "Tax Amount",
        "Bill Date",
    ]
    + ["Stockist Code", "Net Value"],
    [
        "Stockist Code",
        "HQ Code",
        "Qty",
        "Gross Value",
        "Lot",
        " Bill Date",
        *[None] * 43,
        "Net Value",
        "Lot",
    ],
    ["Stockist", "Bill Date", "Lot"],
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables as Parquet."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), output_dir / f"{name}.parquet"
        )


class _EdgeCaseGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        clubbing = [("P1", "Alpha", "P1"), ("P2", "Alpha", "P1")]
        clubbing += [("P3", None, "P2"), ("P4", "Beta", None), ("P5", "", "P5")]
        return {
            "primary_sales": self.sales(),
            "stockist_mapping": self.assignments(26, STOCKISTS) + self.unstaffed(),
            "mapping_master": [
                {
                    schemas.MAPPING_FROM_MASTER[name]: value
                    for name, value in row.items()
                }
                for row in self.assignments(
                    60, [*STOCKISTS, "U1", "U2\t", "N1", *(f"M{n}" for n in range(20))]
                )
            ],
            "employees": [
                self.employee() | {"emp_id": emp_id, "manager_emp_id": manager_id}
                for emp_id, manager_id in MANAGERS.items()
            ],
            "product_clubbing": [
                dict(zip(schemas.CLUBBING.columns, row, strict=True))
                for row in clubbing
            ],
            "targets": self.targets(),
            "target_sheet": self.target_sheet(),
            "report_rows": self.report_rows(),
            "workbooks": self.workbooks(),
            "master_workbooks": [],
            "stock_statements": self.stock(schemas.STOCK_STATEMENTS, 40),
            "stock_statement_items": self.stock(schemas.STOCK_ITEMS, 150),
            "edit_log": self.edits(),
        }

    def row(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def sales(self) -> list[dict]:
        lines = [
            self.row(
                period_year=YEARS,
                period_month=MONTHS,
                bill_date=DAYS,
                distributor_code=["007", " 007", "", None],
            )
            | self.row(
                stockist_code=STOCKISTS * 2 + RARE_STOCKISTS,
                stockist_name=NAMES,
                hq_code=HQS,
                hq_name=HQ_NAMES,
            )
            | self.row(
                mr_emp_id=["R1", "R2", "r1", "", None], raw_product_code=PRODUCTS
            )
            | self.row(quantity=NUMBERS, amount=NUMBERS)
            for _ in range(500)
        ]
        base_line = {
            "period_year": 2025,
            "period_month": 5,
            "stockist_code": "S1",
            "quantity": "1",
        }
        lines += [
            base_line | {"amount": amount} for amount in ("0.10", "0.20", "-0.30")
        ]
        lines.append(base_line | {"period_year": 2026, "amount": "5"})
        lines.append(base_line | {"stockist_code": "U1", "mr_emp_id": "R9"})
        lines += self.choices(lines[:60], k=200)
        return [
            line | self.row(uploaded_at=STAMPS, uploaded_by=["E9", "E10", "", None])
            for line in lines
        ]

    def assignments(self, count: int, stockist_codes: list) -> list[dict]:
        return [
            self.row(
                stockist_code=stockist_codes,
                stockist_name=NAMES,
                hq_code=HQS,
                hq_name=HQ_NAMES,
                distributor_name=NAMES,
            )
            | self.row(
                distributor_code=["007", None],
                area=["A", None],
                region=["R", "R ", None],
                zone=["Z", None],
            )
            | self.row(
                **dict.fromkeys(
                    schemas.REP_SLOTS, self.choice([PEOPLE, PEOPLE, BLANKS])
                )
            )
            | self.row(
                **dict.fromkeys(schemas.MANAGER_SLOTS, self.choice([PEOPLE, BLANKS]))
            )
            for _ in range(count)
        ]

    def unstaffed(self) -> list[dict]:
        return [
            {"stockist_code": code, "hq_code": hq}
            for code, hq in (("N1", "H1"), ("N2 ", " H2"), ("N3", "H9"))
        ]

    def employee(self) -> dict:
        return self.row(
            emp_id=[*PEOPLE, "NEW"],
            name=NAMES,
            designation=["BE", "BE", "BE", "BE", "be", "BE ", "ASM", None],
            hq_code=[*HQS, "H8", "H8 ", "H8", "H9"],
            hq_name=HQ_NAMES,
            state=["North ", "", None],
            region=["East", "East ", None],
            is_admin=[True, None],
            active=[True, True, True, False, None],
        )

    def targets(self) -> list[dict]:
        shares = ["0", "0.00002", "0.00002", "0.33333333", "-0.5", "2", None]
        return [
            self.row(
                emp_id=PEOPLE,
                hq_code=HQS,
                hq_name=HQ_NAMES,
                product_code=PRODUCTS,
                month_num=MONTHS,
            )
            | self.row(year=[*YEARS, 2027], val_target_total=NUMBERS)
            | self.row(val_target_per_be=shares, unit_target_per_be=shares)
            for _ in range(400)
        ]

    def target_sheet(self) -> list[dict]:
        month_choices = {
            name: ["0", "1", "0.0001", "-2.5", "10", None]
            for pair in schemas.MONTH_COLUMNS
            for name in pair
        }
        return [
            self.row(
                hq_code=HQS,
                hq=HQ_NAMES,
                brand=["Alpha", " Beta", None],
                product_code=PRODUCTS,
                **month_choices,
            )
            | self.row(
                **dict.fromkeys(
                    schemas.SHEET_SLOTS,
                    self.choice([PEOPLE, BLANKS, ["VACANT", "Vacant", "E9"]]),
                )
            )
            | self.row(manager_emp_id=PEOPLE, state=["South ", None])
            | self.row(no_of_bes=["0", "1", "2.9", "3", "7", "-1.5", None])
            for _ in range(40)
        ]

    def sheet(self, header: list, header_row: int) -> list[list]:
        def get_cell_choices(heading: str | None) -> list:
            values_by_keyword = {
                "date": DATE_CELLS,
                "stockist": STOCKISTS + RARE_STOCKISTS + [123],
                "product": PRODUCTS,
                "hq": HQS,
            }
            if heading is None:
                return [None]
            return next(
                (
                    values
                    for keyword, values in values_by_keyword.items()
                    if keyword in heading.lower()
                ),
                AMOUNT_CELLS,
            )

        rows = [
            [self.choice(get_cell_choices(heading)) for heading in header]
            for _ in range(30)
        ]
        edge_case_rows = [
            [],
            header,
            rows[0][:3],
            rows[1][:7],
            rows[2],
            [0, None, "", 0.0, None, *rows[3][5:]],
        ]
        return (
            [["Sales register"]] * (header_row - 1) + [header] + rows + edge_case_rows
        )

    def mislabelled(self, valid_cell: dict) -> dict | None:
        corrupt_cells = [
            None,
            valid_cell | {"kind": None},
            valid_cell | {"text": None},
            valid_cell | {"kind": "number"},
        ]
        return self.choice(corrupt_cells) if self.random() < 0.04 else valid_cell

    def report_rows(self) -> list[dict]:
        sheets = [
            self.sheet(header, header_row)
            for header in HEADERS
            for header_row in (1, 3, 4)
        ]
        sheets += [self.sheet(HEADERS[0], 10), self.sheet(HEADERS[0], 11)]
        sheets.append([["Stockist wise"], *self.sheet(HEADERS[3], 2)])
        return [
            {
                "file_name": f"report{index}.xlsx",
                "row_no": row_no,
                "cells": [self.mislabelled(make_cell(v)) for v in row],
            }
            for index, sheet in enumerate(sheets)
            for row_no, row in enumerate(sheet, start=1)
        ]

    def workbooks(self) -> list[dict]:
        sales_workbook = make_workbook(
            {"Sales": sheet_xml(*self.sheet(SALES_HEADER, 2))}
        )
        month_headers = [
            f"{name} {kind} TGT" for name in MONTH_NAMES for kind in ("VAL", "UNIT")
        ]
        target_xml = sheet_xml(
            [],
            ["HQ Code", "Brand", "Product Code", *month_headers],
            ["H1", "Alpha", "P1", *range(24)],
        )
        contents = [
            ("sales", content)
            for content in (
                sales_workbook,
                sales_workbook,
                sales_workbook[:50],
                b"",
                None,
            )
        ]
        contents += [
            ("targets", content)
            for content in (
                make_workbook({TARGET_SHEET_NAME: target_xml}),
                sales_workbook,
            )
        ]
        return [
            {
                "file_name": f"book{index}.xlsx",
                "folder": folder,
                "content": content,
                "received_at": STAMPS[0],
            }
            for index, (folder, content) in enumerate(contents)
        ]

    def stock_values(self, null_choices: list) -> dict:
        measure_choices = [None, Decimal(0), Decimal(1), Decimal("2.5")]
        return self.row(
            scope_emp_id=["E1", "E3", "E5", "GONE"] * 3 + null_choices,
            period_year=[2025, 2026] * 6 + null_choices,
            period_month=[12, 1, 2, 0] * 3 + null_choices,
            stockist_code=["S1", "S2", " S2"] * 4 + null_choices,
            product_code=["P1", "P4"] * 6 + null_choices,
            **dict.fromkeys(
                ("opening_units", "secondary_units", "sale_rate"), measure_choices
            ),
        )

    def stock(self, spec: schemas.TableSpec, count: int) -> list[dict]:
        rows = [
            self.stock_values([]) | self.row(uploaded_at=STAMPS, updated_at=STAMPS)
            for _ in range(count)
        ]
        rows.append(rows[0] | {"scope_emp_id": f"only in {spec.name}"})
        return list(
            {tuple(row[name] for name in spec.key): row for row in rows}.values()
        )

    def edits(self) -> list[dict]:
        edits = [
            self.row(edit_id=[edit_id], edited_at=STAMPS, edited_by=PEOPLE)
            | self.row(action=["upsert"] * 4 + ["delete", "Upsert", None])
            | self.row(
                table_name=[
                    "employees",
                    "stock_statements",
                    *["stock_statement_items"] * 4,
                    "other",
                ]
            )
            | self.row(
                employee=[self.employee()] * 9 + [None],
                stock=[self.stock_values([None])] * 9 + [None],
            )
            for edit_id in range(400)
        ]
        return edits + self.choices(edits, k=40)
