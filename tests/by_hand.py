"""Row-by-row Python reference implementations, used to verify the Spark jobs that SQL cannot express."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"
)


def value(cell: str | None) -> str | None:
    return None if cell in ("", "NA", "N/A", "NULL", "NaN") else cell


def parse_integer(cell: str | None) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", cell or ""):
        return None
    number = int(cell.split(".")[0])
    return number if -(2**31) <= number < 2**31 else None


def parse_timestamp(cell: str | None) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(cell).replace(tzinfo=None)
            if re.fullmatch(_TIMESTAMP_PATTERN, cell or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def is_valid_product(row: dict) -> bool:
    return bool(
        row["schema_version"] in ("1.0", "2.0")
        and re.fullmatch(r"SKU-\d{5}", row["sku"] or "")
        and 3 <= len(value(row["label"]) or "") <= 200
        and row["category"] in ("FOOD", "ELEC", "TOOLS", "CLOTHING", "OTHER")
        and row["unit"] in ("PCS", "KG", "L", "BOX")
        and parse_integer(row["min_stock"]) is not None
        and parse_integer(row["min_stock"]) >= 0
        and parse_timestamp(row["published_at"])
    )


def is_valid_movement(row: dict) -> bool:
    return bool(
        row["schema_version"] == "1.0"
        and value(row["movement_id"])
        and re.fullmatch(r"SKU-\d{5}", row["sku"] or "")
        and parse_integer(row["quantity"])
        and (
            row["movement_type"] in ("IN", "ADJUST")
            or row["movement_type"] == "OUT"
            and parse_integer(row["quantity"]) < 0
        )
        and 1 <= len(value(row["reason"]) or "") <= 500
        and parse_timestamp(row["occurred_at"])
    )


def stock_status(stock: int, min_stock: int) -> str:
    return "ALERT" if stock == 0 else "WARNING" if stock < min_stock else "OK"


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into its header and data records."""
    records = [
        cells
        for cells in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if cells
    ]
    return (records[0], records[1:]) if records else ([], [])


def select_cells(text: str, columns: list[str]) -> list[tuple]:
    """Select the given columns from each CSV record, using None for null markers and absent cells."""
    header, records = parse_csv(text)
    indices = [header.index(name) if name in header else None for name in columns]
    return [
        tuple(value(dict(enumerate(cells)).get(index)) for index in indices)
        for cells in records
    ]


def expected_header_drift(feed: str, text: str) -> tuple:
    expected, optional = (
        (CATALOGUE.names, "supplier_id")
        if feed == "catalogue"
        else (MOVEMENT_V1.names, "movement_id")
    )
    header = list(dict.fromkeys(parse_csv(text)[0]))
    missing = [name for name in expected if name not in header and name != optional]
    unknown = [name for name in header if name not in expected]
    is_reordered = [name for name in header if name in expected] != [
        name for name in expected if name in header
    ]
    return (
        ",".join(missing) or None,
        ",".join(unknown) if unknown else None,
        is_reordered,
        not missing,
    )


def time_coverage(text: str, column: str) -> tuple:
    timestamps = [parse_timestamp(cell) for (cell,) in select_cells(text, [column])]
    valid_timestamps = list(filter(None, timestamps))
    return (
        len(timestamps),
        len(timestamps) - len(valid_timestamps),
        min(valid_timestamps, default=None),
        max(valid_timestamps, default=None),
    )


def expected_bulk_load_rows(text: str) -> list[tuple] | None:
    """Return the typed rows of a movement file, or None if the file is rejected."""
    header, records = parse_csv(text)
    if header != MOVEMENT_V1.names or any(len(cells) != 7 for cells in records):
        return None
    rows = [
        (
            *[c or None for c in cells[:4]],
            parse_integer(cells[4]),
            cells[5] or None,
            parse_timestamp(cells[6]),
        )
        for cells in records
    ]
    has_required_fields = all(None not in (*row[1:5], row[6]) for row in rows)
    return (
        rows
        if has_required_fields and len({row[1] for row in rows}) == len(rows)
        else None
    )


def repaired(row: dict) -> dict:
    normalized = dict(row)
    for name in ("schema_version", "sku", "movement_type"):
        normalized[name] = row[name] and row[name].strip(" \t\r\n")
    for name in ("sku", "movement_type"):
        normalized[name] = (
            normalized[name] and normalized[name].encode().upper().decode()
        )
    if match := re.fullmatch(
        r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", row["occurred_at"] or "", re.ASCII
    ):
        normalized["occurred_at"] = f"{match[3]}-{match[2]}-{match[1]}T{match[4]}:00"
    return normalized


def delivery(rows: list[dict], batch_id: int) -> list[dict]:
    return sorted(
        (row for row in rows if row["batch_id"] == batch_id),
        key=lambda row: row["row_id"],
    )


def expected_strict_outcomes(
    products: list[dict], ledger: list[dict], raw_movements: list[dict]
) -> list[tuple]:
    known_skus, stored_ids, outcomes = (
        {row["sku"] for row in products},
        {row["movement_id"] for row in ledger},
        [],
    )
    for batch_id in sorted({row["batch_id"] for row in raw_movements}):
        rows = [
            row
            for row in delivery(raw_movements, batch_id)
            if is_valid_movement(row) and row["sku"] in known_skus
        ]
        id_counts = Counter(row["movement_id"] for row in rows)
        violation_count = sum(
            count
            for movement_id, count in id_counts.items()
            if count > 1 or len(movement_id) > 36 or movement_id in stored_ids
        )
        stored_ids |= set() if violation_count else set(id_counts)
        outcomes.append(
            (batch_id, len(rows), violation_count, not violation_count, len(stored_ids))
        )
    return outcomes


class Books:
    """In-memory model of the product, ledger and reject queue tables, updated row by row in batch order."""

    def __init__(
        self, products: list[dict], ledger: list[dict], queue: list[dict]
    ) -> None:
        self.minimums = {row["sku"]: row["min_stock"] for row in products}
        self.ledger = {
            row["movement_id"]: (row["sku"], row["quantity"]) for row in ledger
        }
        self.queue = [dict(row) for row in sorted(queue, key=lambda row: row["id"])]

    def take(self, catalogue: list[dict], movements: list[dict]) -> "Books":
        self._replay()
        for batch_id in sorted({row["batch_id"] for row in catalogue + movements}):
            for row in filter(is_valid_product, delivery(catalogue, batch_id)):
                self.minimums[row["sku"]] = parse_integer(row["min_stock"])
            self._replay()
            for row in filter(is_valid_movement, delivery(movements, batch_id)):
                self._route(row | {"quantity": parse_integer(row["quantity"])})
        return self

    def report(self) -> list[tuple]:
        movement_counts = Counter()
        stock_levels = Counter()
        for sku, quantity in self.ledger.values():
            movement_counts[sku] += 1
            stock_levels[sku] += quantity
        products_with_movements = [
            (sku, min_stock)
            for sku, min_stock in self.minimums.items()
            if sku in movement_counts
        ]
        return [
            (
                sku,
                movement_counts[sku],
                stock_levels[sku],
                min_stock,
                stock_status(stock_levels[sku], min_stock),
            )
            for sku, min_stock in products_with_movements
        ]

    def _route(self, row: dict) -> None:
        if row["sku"] in self.minimums:
            self.ledger.setdefault(row["movement_id"], (row["sku"], row["quantity"]))
        elif all(entry["movement_id"] != row["movement_id"] for entry in self.queue):
            self.queue.append(row | {"status": "PENDING"})

    def _replay(self) -> None:
        for entry in self.queue:
            required_values = [
                entry[name]
                for name in ("movement_id", "movement_type", "quantity", "occurred_at")
            ]
            if (
                entry["status"] == "PENDING"
                and entry["sku"] in self.minimums
                and None not in required_values
            ):
                entry["status"] = "REPLAYED"
                self.ledger.setdefault(
                    entry["movement_id"], (entry["sku"], entry["quantity"])
                )
