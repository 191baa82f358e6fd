"""Every report with a SQL statement returns the same rows as DuckDB running it.

Rows are compared as multisets; for reports with a defined order the sort
key columns are also compared in order.
"""

import pytest

from ledgerline import jobs
from ledgerline.plans.statements import statement, statement_names
from tests.helpers import as_multiset, duckdb_rows, norm_rows

# Column positions that define each sorted report's order.
ORDER_KEYS = {
    "country_codes": [0, 2],
    "finalized_deliveries": [6, 0],
    "customer_addresses": [1, 2],
    "order_calendar": [3, 4, 1, 0],
    "order_calendar_page": [3, 4, 1, 0],
    "latest_orders": [1, 0],
    "latest_orders_with_salesperson": [1, 0],
    "invoice_vs_picked": [3],
    "month_of_year_totals": [0],
    "monthly_top_items": [0, 2],
    "monthly_customer_pivot": [0],
    "customer_top_item_prices": [0, 3],
    "high_revenue_months": [0],
    "customer_credit_exposure": [4, 0],
    "monthly_pick_shortfall": [0],
    "supplier_delivery_delays": [2, 0],
}

NAMES = statement_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, root, name, scale):
    folder = f"{root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    columns, expected = duckdb_rows(folder, statement(name))
    assert df.columns == columns
    assert as_multiset(got) == as_multiset(expected)
    if name in ORDER_KEYS:
        keys = ORDER_KEYS[name]
        assert [tuple(r[i] for i in keys) for r in norm_rows(got)] == \
               [tuple(r[i] for i in keys) for r in norm_rows(expected)]


def test_item_buyers_for_another_item(spark, root):
    from ledgerline.plans import orders
    from ledgerline.sources import load_tables
    folder = f"{root}/sf0.01"
    t = load_tables(spark, folder)
    name = t.stock_items.where("stock_item_id = 5").first().stock_item_name
    got = orders.item_buyers(t, name).collect()
    sql = statement("item_buyers").replace("'Ceramic mug (Yellow) el-217'", "'" + name.replace("'", "''") + "'")
    _, expected = duckdb_rows(folder, sql)
    assert as_multiset(got) == as_multiset(expected) and len(got) > 0


@pytest.mark.parametrize("name", ["high_revenue_months", "high_revenue_months_filled"])
def test_high_revenue_with_a_threshold_that_selects_months(spark, root, name):
    from ledgerline.plans import sales
    from ledgerline.sources import load_tables
    folder = f"{root}/sf0.01"
    got = getattr(sales, name)(load_tables(spark, folder), threshold=300000).collect()
    _, expected = duckdb_rows(folder, statement(name).replace("4600000", "300000"))
    assert as_multiset(got) == as_multiset(expected)
    assert any(r.revenue > 0 for r in got)
