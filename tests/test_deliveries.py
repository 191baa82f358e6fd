"""The finalized-delivery reports on hand-made purchase orders (all values are made up)."""

import datetime as dt

import pytest

from ledgerline.plans import purchasing
from tests.tables import tables

DAY = dt.date


@pytest.mark.parametrize("report", ["finalized_deliveries", "finalized_delivery_contacts"])
def test_limits_methods_and_unknown_suppliers(spark, report):
    def order(number, day, method=1, supplier=1, final=True):
        return {"purchase_order_id": number, "supplier_id": supplier, "order_date": DAY(2012, 12, 1), "delivery_method_id": method,
                "contact_person_id": 5, "expected_delivery_date": day, "is_order_finalized": final}

    t = tables(
        spark,
        delivery_methods=[{"delivery_method_id": 1, "delivery_method_name": "Air Freight"},
                          {"delivery_method_id": 2, "delivery_method_name": "Refrigerated Air Freight"},
                          {"delivery_method_id": 3, "delivery_method_name": "Road Freight"}],
        suppliers=[{"supplier_id": 1, "supplier_name": "Example Supplies"}],
        people=[{"person_id": 5, "full_name": "Example Person"}],
        purchase_orders=[order(1, DAY(2013, 1, 1)), order(2, DAY(2013, 1, 31), method=2), order(3, DAY(2012, 12, 31)),
                         order(4, DAY(2013, 2, 1)), order(5, DAY(2013, 1, 15), method=3), order(6, DAY(2013, 1, 15), final=False),
                         order(7, DAY(2013, 1, 15), supplier=9), order(8, None)])
    got = {r.purchase_order_id: r.supplier_name for r in getattr(purchasing, report)(t).collect()}
    assert got == {1: "Example Supplies", 2: "Example Supplies", 7: None}
