"""Sequential, pure Python reference implementations of the parsing and warehouse load rules."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

from tests.support.deliveries import SourceRow, run_date, run_ts, get_entity_records
from tillhouse.sources.entities import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    STORES,
)

WHITESPACE = " \t\n\v\f\r"
CENT = Decimal("0.01")
MIN_EFFECTIVE_DATE = date(1900, 1, 1)


def number(text: str | None, precision: int = 12) -> Decimal | None:
    text = (text or "").strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= 10 ** (precision - 2) - CENT / 2:
        return None
    return Decimal(text).quantize(CENT, ROUND_HALF_UP) + 0


def day(text: str | None) -> date | None:
    text = (text or "").strip(WHITESPACE)
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, header first. Return None if a quote is unclosed."""
    text = text.removeprefix("\ufeff") + "\r\n"
    records = []
    fields = []
    value = ""
    in_field = False
    pos = 0
    while pos < len(text):
        if text[pos] == '"' and not in_field:
            quoted = re.compile(r'"((?:[^"]|"")*+)"').match(text, pos)
            if not quoted:
                return None
            value = quoted[1].replace('""', '"')
            in_field = True
            pos = quoted.end()
        elif text.startswith(("\n", "\r\n"), pos):
            if fields or in_field:
                records.append([*fields, value])
            fields = []
            value = ""
            in_field = False
            pos = text.index("\n", pos) + 1
        elif text[pos] == ",":
            fields = [*fields, value]
            value = ""
            in_field = False
            pos = pos + 1
        else:
            value = value + text[pos]
            in_field = True
            pos = pos + 1
    return records


def _all_at_least(minimum: Decimal | int, *values: Decimal | None) -> bool:
    return all(value is not None and value >= minimum for value in values)


def _dates_valid_or_blank(*dates: str | None) -> bool:
    return all(day(text) or not (text or "").strip(WHITESPACE) for text in dates)


class ReferenceDimension:
    """In-memory SCD Type 2 dimension.

    `versions` maps each business key to a list of [start date, end date, tracked values].
    `keys` maps each source ID to its business key.
    """

    def __init__(self, unknown_key, differs=lambda old, new: old != new):
        self.versions, self.keys = defaultdict(list), {}
        self.unknown_key = unknown_key
        self.differs = differs

    def merge(self, batch_no: int, members: dict[int, tuple]) -> None:
        """Merge members given as source ID -> (business key, start date, tracked values).

        If several members share a business key, use the one with the highest source ID.
        """
        self.keys |= {source_id: member[0] for source_id, member in members.items()}
        by_key = {
            key: rest for _, (key, *rest) in sorted(members.items()) if key is not None
        }
        for key, (start, tracked) in by_key.items():
            versions = self.versions[key]
            if not versions:
                versions.append([start, date.max, tracked])
            elif self.differs(versions[-1][2], tracked):
                versions[-1][1] = run_date(batch_no)
                versions.append([run_date(batch_no), date.max, tracked])

    def pick(self, source_id: int | None, as_of: date, batch_no: int) -> tuple:
        key = self.keys.get(source_id)
        matches = [
            (key, version)
            for version, (start, end, _) in enumerate(self.versions.get(key, []), 1)
            if batch_no == 0 or start <= as_of < end
        ]
        return matches[-1] if matches else (self.unknown_key, 0)


def _product_differs(old: tuple, new: tuple) -> bool:
    return (
        abs(old[0] - new[0]) > CENT or abs(old[1] - new[1]) > CENT or old[2] != new[2]
    )


class ReferenceWarehouse:
    """In-memory star schema loaded batch by batch, with order line counts per batch and action."""

    def __init__(self, rows: Sequence[SourceRow], batches: int):
        self.customers = ReferenceDimension("N/A")
        self.stores = ReferenceDimension(-1)
        self.products = ReferenceDimension("N/A", _product_differs)
        self.fact, self.actions = [], Counter()
        for batch_no in range(batches):
            batch_rows = [row for row in rows if row.values["batch_no"] == batch_no]
            customers, products, categories, stores, orders, lines = (
                {row[entity.id]: row for row in get_entity_records(batch_rows, entity)}
                for entity in (
                    CUSTOMERS,
                    PRODUCTS,
                    CATEGORIES,
                    STORES,
                    ORDERS,
                    ORDER_DETAILS,
                )
            )
            survivors = self._merge_customers(batch_no, customers, orders)
            self._merge_products(batch_no, products, categories)
            self._merge_stores(batch_no, stores)
            self._upsert(
                batch_no,
                list(self._sales(batch_no, orders, lines, products, survivors)),
            )

    def sales_by_version(self) -> list[tuple]:
        return sorted(
            (row["line"], row["batch"], row["key"][0], row["day"], *row["key"][1:])
            + (*row["measures"], row["hash"], row["at"])
            for row in self.fact
        )

    def _merge_customers(
        self, batch_no: int, customers: dict, orders: dict
    ) -> dict[int, int]:
        groups = defaultdict(list)
        survivors = {}
        members = {}
        for source_id, row in customers.items():
            if _dates_valid_or_blank(row["birth_date"], row["registration_date"]):
                groups[row["customer_name"], row["city"], row["province"]].append(
                    source_id
                )
        for (_, *location), ids in groups.items():
            survivor_id = min(
                ids, key=lambda i: (day(customers[i]["birth_date"]) or date.max, i)
            )
            survivors |= dict.fromkeys(ids, survivor_id)
            customer_orders = (
                row for row in orders.values() if row["customer_id"] in ids
            )
            order_dates = [day(row["order_date"]) for row in customer_orders]
            registered_on = day(customers[survivor_id]["registration_date"])
            start = (
                min([registered_on, *filter(None, order_dates)])
                if registered_on
                else MIN_EFFECTIVE_DATE
            )
            location = ["No Informado" if part is None else part for part in location]
            members[survivor_id] = (
                customers[survivor_id]["customer_code"],
                start,
                location,
            )
        self.customers.merge(batch_no, members)
        return survivors

    def _merge_products(self, batch_no: int, products: dict, categories: dict) -> None:
        has_category_names = any(
            row["category_name"] is not None for row in products.values()
        )
        members = {}
        for source_id, row in products.items():
            cost = number(row["unit_cost"])
            price = number(row["list_price"])
            name = (
                row if has_category_names else categories.get(row["category_id"], {})
            ).get("category_name")
            category = "Sin Categoría" if name is None else name.strip(WHITESPACE)
            if _all_at_least(0, cost, price):
                start = run_date(batch_no) if batch_no else MIN_EFFECTIVE_DATE
                members[source_id] = (row["sku"], start, (cost, price, category))
        self.products.merge(batch_no, members)

    def _merge_stores(self, batch_no: int, stores: dict) -> None:
        members = {}
        for source_id, row in stores.items():
            surface = number(row["surface_m2"], 10)
            if _all_at_least(CENT, surface) and _dates_valid_or_blank(
                row["opening_date"]
            ):
                tracked = (surface, row["city"], row["province"])
                members[source_id] = (
                    source_id,
                    day(row["opening_date"]) or MIN_EFFECTIVE_DATE,
                    tracked,
                )
        self.stores.merge(batch_no, members)

    def _sales(
        self, batch_no: int, orders: dict, lines: dict, products: dict, survivors: dict
    ):
        for line_id, row in lines.items():
            quantity = number(row["quantity"], 10)
            discount_pct = number(row["discount_pct"], 5)
            price = number(row["unit_price"])
            net = number(row["net_amount"])
            header = orders.get(row["order_id"])
            order_date = header and day(header["order_date"])
            if not (order_date and _all_at_least(CENT, quantity)):
                continue
            if not _all_at_least(
                0, price, discount_pct, net, number(header["net_amount"])
            ):
                continue
            unit = products.get(row["product_id"], {}).get("unit") or ""
            if products and "kg" not in unit.lower():
                quantity = quantity.to_integral_value("ROUND_CEILING").quantize(CENT)
            gross = (quantity * price).quantize(CENT, ROUND_HALF_UP)
            measures = (
                quantity,
                price,
                gross,
                number(row["discount_amount"]) or 0 * CENT,
                net,
            )
            customer_id = survivors.get(header["customer_id"], header["customer_id"])
            versions = (
                *self.customers.pick(customer_id, order_date, batch_no),
                *self.products.pick(row["product_id"], order_date, batch_no),
                *self.stores.pick(header["store_id"], order_date, batch_no),
            )
            yield {
                "line": line_id,
                "batch": batch_no,
                "key": (row["order_id"], *versions),
                "day": int(order_date.strftime("%Y%m%d")),
                "measures": measures,
                "hash": md5("|".join(map(str, measures)).encode()).hexdigest(),
                "at": run_ts(batch_no),
            }

    def _upsert(self, batch_no: int, sales: list[dict]) -> None:
        existing_rows = list(self.fact)
        key_counts = Counter(sale["key"] for sale in sales)
        for sale in sales:
            matches = [row for row in existing_rows if row["key"] == sale["key"]]
            order_exists = any(row["key"][0] == sale["key"][0] for row in existing_rows)
            if order_exists and (key_counts[sale["key"]] > 1 or len(matches) > 1):
                action = "ambiguous"
            elif not matches:
                action = "inserted"
                self.fact.append(sale)
            elif matches[0]["hash"] == sale["hash"]:
                action = "unchanged"
            else:
                action = "updated"
                matches[0].update(
                    {name: sale[name] for name in ("measures", "hash", "at")}
                )
            self.actions[batch_no, action] += 1
