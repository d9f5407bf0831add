"""Row-by-row Python reference implementation of the ingestion rules, used to verify batch jobs."""

from pathlib import Path

from tests.comparison import run_duckdb_query
from tillhouse.plans.registry import load_expected_sql


def _is_open(time: str | None) -> bool:
    return "10:00:00" <= (time or "") <= "23:00:00"


def _query_rows_by_key(folder: str | Path, sql: str) -> dict:
    return {key: tuple(values) for key, *values in run_duckdb_query(folder, sql)}


def expected_loaded_rows(folder: str, table: str) -> dict:
    """Return the rows expected from loading a table's CSV delivery, indexed by key."""
    return _query_rows_by_key(folder, load_expected_sql(f"load_{table}_csv"))


def total(values) -> object:
    """Return the sum of the non-null values, or None if there are none."""
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


class Restaurant:
    """In-memory model of four keyed tables and a fact table.

    Each fact row holds a posted line's month, category, source and three measures.
    """

    def __init__(self, headers: dict, lines: dict, products: dict, recipes: dict):
        self.headers = headers
        self.lines = lines
        self.products = products
        self.recipes = recipes
        self.fact = {}
        self.post(lines, "initial")

    @classmethod
    def stored_in(cls, folder: str) -> "Restaurant":
        table_queries = (
            f"FROM {name}" for name in ("order_lines", "products", "product_types")
        )
        return cls(
            *(
                _query_rows_by_key(folder, q)
                for q in (load_expected_sql("normalize_order_times"), *table_queries)
            )
        )

    @classmethod
    def rebuilt_from(cls, folder: str) -> "Restaurant":
        tables = ("order_headers", "order_lines", "products", "product_types")
        return cls(*(expected_loaded_rows(folder, table) for table in tables))

    def insert_lines(self, incoming_lines: list[tuple]) -> list[tuple]:
        """Insert valid lines in arrival order and return the validation result for every line."""
        results = []
        for arrival_id, line_id, order_id, product_id, quantity, entered_at in sorted(
            incoming_lines
        ):
            header = self.headers.get(
                order_id, (entered_at.date(), f"{entered_at:%H:%M:%S}")
            )
            if line_id is None or order_id is None:
                status = "null_key"
            elif product_id not in self.products:
                status = "unknown_product"
            elif line_id in self.lines:
                status = "duplicate_key"
            else:
                status = "accepted" if _is_open(header[1]) else "outside_hours"
            header_fields = (False, None, None)
            if status == "accepted":
                header_fields = (order_id not in self.headers, *header)
                self.headers[order_id] = header
                self.lines[line_id] = (order_id, product_id, quantity)
            results.append((arrival_id, line_id, order_id, status, *header_fields))
        return results

    def add_orders(self, requests: list[tuple]) -> list[int]:
        """Create an order for each distinct valid request and return the new line IDs."""
        new_line_ids = []
        for _, product_id, quantity, requested_at in sorted(set(requests)):
            if product_id in self.products and _is_open(f"{requested_at:%H:%M:%S}"):
                order_id, line_id = (
                    max(ids, default=0) + 1 for ids in (self.headers, self.lines)
                )
                self.headers[order_id] = (
                    requested_at.date(),
                    f"{requested_at:%H:%M:%S}",
                )
                self.lines[line_id] = (order_id, product_id, quantity)
                new_line_ids.append(line_id)
        return new_line_ids

    def post(self, line_ids, source: str) -> None:
        """Insert a fact row for each given line that has an order header and no fact row yet."""
        for line_id in set(line_ids) - set(self.fact):
            order_id, product_id, units = self.lines[line_id]
            if order_id in self.headers:
                day, time = self.headers[order_id]
                recipe_id, _, price = self.products.get(product_id, [None] * 3)
                _, category, ingredients = self.recipes.get(recipe_id, [None] * 3)
                has_revenue = _is_open(time) and None not in (price, units)
                self.fact[line_id] = (
                    (day and day.year, day and day.month, category, source),
                    units,
                    units if "olives" in (ingredients or "").lower() else None,
                    float(price * units) if has_revenue else None,
                )
