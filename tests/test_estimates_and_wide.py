"""Estimates stay within their stated error; the counts per customer label equals a plain count."""

import pytest

from ledgerline import jobs
from tests.helpers import duckdb_rows

LINES = "(SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_error(spark, root, scale):
    folder = f"{root}/{scale}"
    got = {r.stock_item_id: r.estimated_buyers
           for r in jobs.approx_distinct_buyers_per_item(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT l.stock_item_id, count(DISTINCT i.customer_id)
        FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1""")
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invoice_total_quantiles_rank_error(spark, root, scale):
    folder = f"{root}/{scale}"
    got = jobs.approx_invoice_total_quantiles(spark, folder).collect()
    _, totals = duckdb_rows(folder, f"""
        SELECT CAST(date_trunc('month', i.invoice_date) AS DATE), sum(l.quantity * l.unit_price) AS t
        FROM {LINES} l JOIN invoices i ON i.invoice_id = l.invoice_id
        GROUP BY l.invoice_id, 1 HAVING t IS NOT NULL""")
    by_month = {}
    for month, total in totals:
        by_month.setdefault(month, []).append(total)
    assert {r.month_start for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month_start])
        n = len(values)
        assert r.invoices == n
        for q, estimate in ((0.5, r.median_total), (0.9, r.p90_total)):
            assert estimate in values
            rank = sum(v <= estimate for v in values)
            assert abs(rank / n - q) <= 0.01 + 1 / n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_items_share(spark, root, scale):
    folder = f"{root}/{scale}"
    got = {(r.month_start, r.stock_item_id): r.estimated_units
           for r in jobs.approx_top_items_per_month(spark, folder).collect()}
    _, units = duckdb_rows(folder, f"""
        SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS m, l.stock_item_id, sum(l.quantity) AS u,
               sum(sum(l.quantity)) OVER (PARTITION BY CAST(date_trunc('month', i.invoice_date) AS DATE)) AS t
        FROM {LINES} l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2""")
    for month, item, u, total in units:
        u, total = float(u), float(total)
        if u >= 0.05 * total:
            assert (month, item) in got
        if u < 0.04 * total:
            assert (month, item) not in got
        if (month, item) in got:
            assert abs(got[(month, item)] - u) <= 0.01 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_pivot_matches_counts(spark, root, scale):
    folder = f"{root}/{scale}"
    rows = jobs.customer_label_pivot_all(spark, folder).collect()
    got = {(r.month_start, r.label): r.invoices for r in rows}
    _, expected = duckdb_rows(folder, """
        WITH lab AS (
          SELECT customer_id,
                 CASE WHEN length(rtrim(customer_name)) - instr(rtrim(customer_name), '(') - 1 > 0
                      THEN substring(rtrim(customer_name), instr(rtrim(customer_name), '(') + 1,
                                     length(rtrim(customer_name)) - instr(rtrim(customer_name), '(') - 1)
                      ELSE '' END AS label
          FROM customers)
        SELECT CAST(date_trunc('month', i.invoice_date) AS DATE), l.label, count(*)
        FROM invoices i JOIN lab l ON l.customer_id = i.customer_id GROUP BY 1, 2""")
    assert got == {(m, label): n for m, label, n in expected}
    assert len(got) == len(rows)
