"""Generate small synthetic test tables with many ties, duplicates, nulls, boundary values and malformed cells."""

from datetime import datetime, timedelta
from random import Random

SKUS = [f"SKU-{number:05d}" for number in range(24)] + ["SKU-٠١٢٣٤", "SKU-99999"]
STORED_SKUS = SKUS[:14]
MISSING = [None, "", "NA", "N/A", "NULL", "NaN"]
EDGE_CASE_SKUS = [
    "sku-00001",
    " SKU-00001",
    "SKU-00001\n",
    "SKU-00001\r",
    "SKU-0001",
    "SKU-" + "9" * 20,
]
EDGE_CASE_INTEGERS = [
    "+07",
    "5.00",
    "5.",
    "5.5",
    " 5",
    "1e3",
    "-0",
    "٣",
    "2147483647",
    "2147483648",
    "-2147483648",
]
EDGE_CASE_TIMES = [
    "2024-02-29",
    "2024-02-30",
    "2024-03-31T02:30",
    "2024-03-31 02:30:00.5+23:59",
    "2024-12-31T23:59:59.999999Z",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00:00.1234567",
    "2024-1-5",
    "2024-01-05Z",
    "05/01/2024 10:30",
    "31/02/2024 10:30",
]
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "two\r\nlines\n",
    " padded ",
    "back\\slash",
    "📦" * 200,
    "📦" * 201,
    "x" * 501,
    "na",
]
WORDS = "steel Steel bolt nut long short blue é e\u0301 📦".split()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    movements = [_make_movement(rng, index) for index in range(420)]
    return {
        "products": [
            _make_product(rng, sku)
            for sku in STORED_SKUS + [f"SKU-5{index:04d}" for index in range(60)]
        ],
        "movements": movements,
        "movements_history": [
            _make_history_row(rng, rng.choice(movements)) for _ in range(500)
        ],
        "rejected_movements": [
            _make_queue_entry(rng, 3 * index) for index in range(90)
        ],
        "deliveries": [_make_delivery(rng, batch_id) for batch_id in range(1, 11)],
        "catalogue_inbox": [
            _make_catalogue_row(rng, row_id) for row_id in rng.sample(range(1000), 70)
        ],
        "movement_inbox": [
            _make_movement_row(rng, row_id) for row_id in rng.sample(range(5000), 600)
        ],
        "csv_files": [_make_csv_file(rng, file_id) for file_id in range(60)],
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on one of a few dates, including the European daylight saving transitions."""
    month_day = rng.choice(
        [(1, 1), (1, 31), (3, 31), (6, 30), (7, 1), (10, 27), (12, 2), (12, 29)]
    )
    offset = rng.choice([0, 0, 60, 60.000001, 1800, 3600.5, 9000, 86399.999999])
    return datetime(2024, *month_day) + timedelta(seconds=offset)


def _skewed_choice(rng: Random, values: list) -> object:
    """Choose a random value, returning the first one about a third of the time."""
    return _maybe_edge_case(rng, rng.choice(values), values[:1], 0.33)


def _random_label(rng: Random) -> str:
    return rng.choice([" ", "\t ", "\r\n"]).join(
        rng.choices(WORDS, k=rng.randint(3, 9))
    )


def _make_product(rng: Random, sku: str) -> dict:
    return {
        "sku": sku,
        "label": _maybe_edge_case(rng, _random_label(rng), [" ", *EDGE_CASE_TEXTS]),
        "category": _maybe_edge_case(
            rng, rng.choice(["FOOD", "TOOLS"]), ["food", "ALL"]
        ),
        "unit": _maybe_edge_case(rng, "PCS", ["KG"], 0.2),
        "min_stock": rng.choice([-1, 0, 0, 3, 5, 2147483647]),
        "supplier_id": rng.choice([None, None, "S1", "s1", "UNKNOWN"]),
        "published_at": _random_timestamp(rng),
        "inserted_at": _maybe_edge_case(rng, _random_timestamp(rng), [None], 0.3),
    }


def _make_movement(rng: Random, index: int) -> dict:
    movement_type = _maybe_edge_case(
        rng, rng.choice(["IN", "OUT", "OUT", "ADJUST"]), ["out", "MOVE"]
    )
    abs_quantity = rng.choice([1, 1, 2, 3])
    occurred_at = _random_timestamp(rng)
    order_reason = f"for ORD-{_skewed_choice(rng, list(range(12)))} or ORD-1"
    referenced_id = _maybe_edge_case(
        rng, f"m{index - rng.randint(0, 3)}", ["", "m1 ", "REF:m1", "m0"], 0.2
    )
    return {
        "movement_id": f"m{index}",
        "sku": _skewed_choice(rng, SKUS[:16] + ["SKU-\uffff", "SKU-📦"]),
        "movement_type": movement_type,
        "quantity": _maybe_edge_case(
            rng,
            -abs_quantity if movement_type == "OUT" else abs_quantity,
            [0, 4, -40, 2**31 - 1, -(2**31)],
            0.03,
        ),
        "reason": rng.choice(
            [
                order_reason,
                order_reason,
                order_reason,
                order_reason,
                f"fix REF:{referenced_id}",
                f"REF:{referenced_id}",
                None,
                "ord-1 ORD-",
            ]
        ),
        "occurred_at": occurred_at,
        "inserted_at": _maybe_edge_case(
            rng, occurred_at + timedelta(days=rng.choice([-1, 1, 1, 2, 70])), [None]
        ),
    }


def _make_history_row(rng: Random, movement: dict) -> dict:
    return movement | {
        "movement_id": _maybe_edge_case(
            rng, movement["movement_id"], [None, "", "stray"]
        ),
        "schema_version": "1.0",
        "quantity": _maybe_edge_case(rng, movement["quantity"], [9, 2**31]),
        "reason": rng.choice(EDGE_CASE_TEXTS),
        "occurred_at": _maybe_edge_case(
            rng, movement["occurred_at"].isoformat() + "-05:00", EDGE_CASE_TIMES
        ),
    }


def _make_queue_entry(rng: Random, queue_id: int) -> dict:
    movement = _make_movement(rng, rng.randint(390, 470))
    return {
        name: _maybe_edge_case(rng, value, [None]) for name, value in movement.items()
    } | {
        "id": queue_id,
        "sku": rng.choice(SKUS[8:]),
        "rejection_reason": "unknown_sku",
        "rejected_at": _maybe_edge_case(rng, _random_timestamp(rng), [None], 0.2),
        "status": _maybe_edge_case(
            rng, "PENDING", ["REPLAYED", "ABANDONED", "pending", None], 0.3
        ),
    }


def _make_delivery(rng: Random, batch_id: int) -> dict:
    return {
        "batch_id": batch_id,
        "feed": "catalogue" if batch_id % 2 else "movements",
        "file_name": rng.choice(
            ["a.csv", "a.csv", "b [2]: é.csv", "c.csv", "d.CSV", "e.csv.tmp"]
        ),
        "modified_at": datetime(
            2024, rng.choice([4, 11]), 1, microsecond=rng.choice([0, 1])
        ),
    }


def _make_catalogue_row(rng: Random, row_id: int) -> dict:
    return {
        "row_id": row_id,
        "batch_id": rng.choice([1, 3, 4, 5, 7, 9, 11]),
        "schema_version": _maybe_edge_case(
            rng, rng.choice(["1.0", "2.0"]), ["1", "3.0", *MISSING]
        ),
        "sku": _maybe_edge_case(
            rng, _skewed_choice(rng, SKUS[:3] + SKUS[12:-1]), EDGE_CASE_SKUS + MISSING
        ),
        "label": _maybe_edge_case(
            rng, rng.choice(["bolt", "nut"]), ["ab", *EDGE_CASE_TEXTS, *MISSING], 0.2
        ),
        "category": _maybe_edge_case(rng, "TOOLS", ["tools", "FOOD", *MISSING]),
        "unit": _maybe_edge_case(rng, "PCS", ["TON", *MISSING]),
        "min_stock": _maybe_edge_case(
            rng, rng.choice(["5", "5.0", "0"]), EDGE_CASE_INTEGERS + MISSING, 0.15
        ),
        "published_at": _maybe_edge_case(
            rng, _random_timestamp(rng).isoformat(), EDGE_CASE_TIMES + MISSING, 0.15
        ),
        "supplier_id": rng.choice(["S1", "S1", "S" * 51, *MISSING]),
    }


def _make_movement_row(rng: Random, row_id: int) -> dict:
    movement = _make_movement(rng, _skewed_choice(rng, list(range(900, 380, -1))))
    edge_case_ids = [
        "y" * 37,
        f"{row_id:08x}-0000-4000-8000-000000000000",
        f"{row_id:08x}-1111-4000-8000-000000000000",
    ]
    return {
        "row_id": row_id,
        "batch_id": rng.choice([2, 4, 6, 8, 10, 12]),
        "schema_version": _maybe_edge_case(
            rng, "1.0", ["2.0", "1.0\r", " 1.0", *MISSING]
        ),
        "movement_id": _maybe_edge_case(
            rng, movement["movement_id"], edge_case_ids * 4 + MISSING, 0.2
        ),
        "sku": _maybe_edge_case(
            rng, _skewed_choice(rng, SKUS), EDGE_CASE_SKUS + MISSING
        ),
        "movement_type": _maybe_edge_case(
            rng, movement["movement_type"], ["\tin", "ın", "TRANSFER-OUT", *MISSING]
        ),
        "quantity": _maybe_edge_case(
            rng, str(movement["quantity"]), EDGE_CASE_INTEGERS + MISSING, 0.15
        ),
        "reason": _maybe_edge_case(rng, "picked", EDGE_CASE_TEXTS + MISSING, 0.2),
        "occurred_at": _maybe_edge_case(
            rng, movement["occurred_at"].isoformat(), EDGE_CASE_TIMES + MISSING, 0.15
        ),
    }


def _make_csv_file(rng: Random, file_id: int) -> dict:
    feed, make_row = rng.choice(
        [("catalogue", _make_catalogue_row), *[("movements", _make_movement_row)] * 2]
    )
    columns = list(make_row(rng, 0))[2:]
    edge_case_headers = [
        columns[::-1],
        columns[:1] + columns[2:],
        [*columns, "site", "site"],
        ["sku", *columns],
        ["SKU", "", "a,\nb"],
    ]
    header = _maybe_edge_case(rng, columns, edge_case_headers, 0.5)
    rows = [make_row(rng, row_id) for row_id in range(rng.randint(0, 4))]
    records = [[row.get(name, "x") or "" for name in header] for row in rows]
    records = [
        _maybe_edge_case(rng, cells, [cells[:2], [*cells, ""], [""], [" "]])
        for cells in records
    ]
    text = _maybe_edge_case(
        rng, csv_text(rng, [header, *records]), ["", "\ufeff", "\r\n"]
    )
    return dict(
        file_id=file_id,
        feed=feed,
        file_name="same.csv",
        modified_at=_random_timestamp(rng),
        csv_text=text,
    )


def csv_text(rng: Random, records: list[list[str]]) -> str:
    """Serialize records as CSV, randomly varying the quoting, line endings, blank lines and byte-order mark."""

    def format_cell(cell: str, is_only_cell: bool) -> str:
        needs_quotes = (
            any(char in cell for char in ",\r\n")
            or cell.startswith('"')
            or (is_only_cell and not cell)
        )
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else cell
        )

    text = rng.choice(["", "", "\ufeff", "\n"])
    for record_number, cells in enumerate(records, start=1):
        text += ",".join(format_cell(cell, len(cells) == 1) for cell in cells)
        text += rng.choice(
            ["\n", "\r\n", "\n\r\n", "\n" if record_number < len(records) else ""]
        )
    return text
