"""Jobs without a SQL statement, checked against brute-force Python over the same rows:
the employee/item rollup and the parsed order documents (exact JSON round trip)."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from ledgerlake.plans import staff


def _loads(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def _whole(value):
    if isinstance(value, bool) or value is None:
        return None
    try:
        return Decimal(str(value).strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except Exception:
        return None


def test_employee_order_rollup_matches_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    docs = pq.read_table(f"{tables}/order_documents.parquet").to_pylist()
    items = []
    for d in docs:
        doc = _loads(d["order_data"]) if d["order_data"] is not None else None
        if isinstance(doc, dict) and isinstance(doc.get("items"), list):
            for item in doc["items"]:
                product = item.get("product") if isinstance(item, dict) else None
                price = _whole(item.get("price")) if isinstance(item, dict) else None
                items.append((product if isinstance(product, str) else None, price))
    expected_count = len(items)
    expected_products = len({p for p, _ in items if p is not None})
    expected_total = sum((p for _, p in items if p is not None), Decimal(0))
    rows = staff.employee_order_rollup(spark, tables).collect()
    staff_rows = pq.read_table(f"{tables}/staff.parquet").num_rows
    assert len(rows) == staff_rows
    assert {r.paired_items for r in rows} == {expected_count}
    assert {r.paired_products for r in rows} == {expected_products}
    assert {r.paired_price_total for r in rows} == {expected_total}
    one = rows[0]
    assert json.loads(one.employee_object)["id"] == int(one.employee_id_str)


def _keys_sorted(node) -> bool:
    """Whether every object (parsed as a list of pairs) lists its keys in order."""
    if isinstance(node, list) and all(isinstance(p, tuple) and len(p) == 2 for p in node) and node:
        keys = [k for k, _ in node]
        return keys == sorted(keys) and all(_keys_sorted(v) for _, v in node)
    if isinstance(node, list):
        return all(_keys_sorted(v) for v in node)
    return True
