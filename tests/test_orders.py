"""Tests for order validation, mapping and storage. All payloads, valid and malformed, are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.builders import (
    delivery,
    discount,
    create_source_df,
    price,
    write_source_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, stopped_at_publish
from tierwright.functions import order_map
from tierwright.operators import orders
from tierwright.plans.orders import jobs
from tierwright.plans.statements import load_sql_statement
from tierwright.sources.outputs import (
    CURRENT_ORDERS,
    ORDER_QUARANTINE,
    RECOVERED_ORDERS,
    TYPED_ORDERS,
)
from tierwright.sources.store import Store

VAT = {"title": "VAT", "price": "5.005", "rate": 0.2}
FULL_ORDER = {
    "id": 77,
    "name": "#1077",
    "currency": "EUR",
    "created_at": "2022-12-01T10:00:00+01:00",
    "financial_status": "paid",
    "gateway": "card",
    "subtotal_price": "25.00",
    "total_tax": 5,
    "customer": {"id": 9},
    "discount_codes": [{"code": "TEN"}, {"code": None}],
    "line_items": [
        {"id": 1, "sku": "soap", "quantity": 3, "fulfillment_status": "partial"}
        | price("10.00")
        | discount("5.00")
        | {"tax_lines": [VAT, {"title": "Levy", "price": "0.01", "rate": 0.0005}]}
    ],
    "shipping_lines": [{"title": "NEXT DAY air", "tax_lines": [VAT]} | price("4.00")],
    "unlisted": {"anything": [1]},
}


def create_deliveries_df(spark, payloads):
    return create_source_df(
        spark,
        "shop_orders",
        [delivery(n, payload) for n, payload in enumerate(payloads)],
    )


def collect_ordered_column(df, column):
    return [row[0] for row in df.orderBy("delivery_id").select(column).collect()]


def test_maps_all_canonical_order_fields(spark):
    vat = {
        "taxLineId": 1,
        "taxType": "VAT",
        "taxValue": Decimal("5.01"),
        "taxRate": Decimal("0.2"),
    }
    levy = {
        "taxLineId": 2,
        "taxType": "Levy",
        "taxValue": Decimal("0.01"),
        "taxRate": Decimal("0.0005"),
    }
    canonical_df = orders.canonical_orders(
        orders.accepted(create_deliveries_df(spark, [FULL_ORDER]))
    )
    assert (
        canonical_df.drop("delivery_id").schema.simpleString()
        == order_map.CANONICAL_ORDER_SCHEMA.simpleString()
    )
    assert canonical_df.first().asDict(recursive=True) == {
        "delivery_id": 0,
        "targetOrderId": "M1-77",
        "sourceOrderId": "77",
        "orderNumber": "#1077",
        "orderCurrency": "EUR",
        "createdDateTime": "2022-12-01T10:00:00+01:00",
        "customerAccount": "9",
        "paymentStatus": "paid",
        "paymentMethod": "card",
        "orderStatus": "new",
        "orderType": "standard",
        "orderVersion": "1",
        "orderSubtotalAmount": 25,
        "orderTaxAmount": 5,
        "orderGrandTotal": 29,
        "orderChannel": {
            "marketCode": "M1",
            "channelName": "Shopify",
            "channelCode": "SHP",
        },
        "orderLines": [
            {
                "sourceOrderLineId": "1",
                "itemId": "soap",
                "orderLineStatus": "partial",
                "orderedQuantity": 3,
                "unitOfMeasure": "EA",
                "linePricing": {
                    "regularNetPrice": 10,
                    "offerNetPrice": Decimal("8.33"),
                },
                "orderedLineAmount": 25,
                "deliveredLineAmount": 25,
                "taxLines": [vat, levy],
            }
        ],
        "chargeLines": [
            {
                "chargeLineId": 1,
                "chargeType": "NEXT DAY air",
                "chargeNetValue": 4,
                "taxLines": [vat],
            }
        ],
        "channelSpecificData": [
            {"propertyKey": "orderPriority", "propertyValue": "HIGH"},
            {"propertyKey": "discountCode", "propertyValue": "TEN"},
            {"propertyKey": "discountCode", "propertyValue": None},
        ],
    }


def test_defaults_and_target_id_can_be_overridden(spark):
    defaults = replace(order_map.DEFAULTS, order_type="sample", priority="LOW")
    canonical_df = orders.canonical_orders(
        orders.accepted(create_deliveries_df(spark, [{"id": 5}])), defaults, lit("X-1")
    )
    result = canonical_df.selectExpr(
        "targetOrderId",
        "orderType",
        "channelSpecificData[0].propertyValue",
        "orderLines",
    )
    assert result.first() == ("X-1", "sample", "LOW", [])


def test_reject_reasons(spark):
    valid_json = json.dumps({"detail": {"id": 1}})
    payloads, expected = zip(
        (valid_json, None),
        (None, "malformed"),
        ("", "malformed"),
        ("null", "malformed"),
        (f"[{valid_json}]", "malformed"),
        (valid_json[:-1], "malformed"),
        (f"{valid_json} trailing", "malformed"),
        (f"{valid_json},{valid_json}", "malformed"),
        (f"{valid_json}]}}", "malformed"),
        (f'{valid_json}],"x":[1', "malformed"),
        (f'{valid_json}],"complete":true}} junk', "malformed"),
        (f'{{}}],"documents":[{{}},{valid_json}', "malformed"),
        ('{"detail": {"id": 1,}}', "malformed"),
        ('{"detail": {"id": 1, 1.5: 2}}', "malformed"),
        ('{"detail": {"id": 1, "total_tax": 01.5}}', "malformed"),
        ('{"detail": {"id": 1, "total_tax": 1.}}', "malformed"),
        ('{"detail": {"id": 1, "subtotal_price": 1e3}}', "bad_amount"),
        (
            '{"detail": {"id": 1, "line_items": [{"tax_lines": [{"rate": 5e-4}]}]}}',
            "bad_amount",
        ),
        (
            {
                "id": 1,
                "note": "5.0E-4",
                "line_items": [{"tax_lines": [{"rate": 0.0005}]}],
            },
            None,
        ),
        ('{"detail": {"id": 1, "total_tax": NaN}}', "malformed"),
        ({"line_items": "see attachment"}, "malformed"),
        (
            {"id": 1, "line_items": [{"price_set": {"presentment_money": 3}}]},
            "malformed",
        ),
        ("{}", "no_id"),
        ({"id": "", "total_tax": "n/a"}, "no_id"),
        ({"id": 1, "total_tax": "1,5"}, "bad_amount"),
        ({"id": 1, "total_tax": "1000000000"}, "bad_amount"),
        ({"id": 1, "total_tax": 1000000000.5}, "bad_amount"),
        ({"id": 1, "total_tax": 123456789.25}, None),
        ({"id": 1, "total_tax": "1.5E7"}, "bad_amount"),
        ({"id": 1, "total_tax": "١٢"}, "bad_amount"),
        ({"id": 1, "line_items": [{"quantity": 2.0}]}, "bad_amount"),
        (
            {
                "id": 1,
                "line_items": [
                    None,
                    {"tax_lines": None},
                    {"tax_lines": [{"rate": "1000"}]},
                ],
            },
            "bad_amount",
        ),
    )
    assert collect_ordered_column(
        orders.validate_deliveries(create_deliveries_df(spark, payloads)),
        "reject_reason",
    ) == list(expected)


def test_numeric_literals_preserve_source_formatting(spark):
    literals = ["1.10", "12345678.0", "-0", "1E+2", "123456789012345678901234567890"]
    json_fields = r'"name": "a \" 1.50, \\", "total_tax": 1.00499999999999999999 , "subtotal_price": -0.005'
    payloads = [
        f'{{"detail": {{{json_fields}, "id": {literal}}}}}' for literal in literals
    ]
    canonical_df = orders.canonical_orders(
        orders.accepted(create_deliveries_df(spark, payloads))
    )
    assert_same_rows(
        canonical_df.select(
            "sourceOrderId", "orderNumber", "orderTaxAmount", "orderSubtotalAmount"
        ),
        [(literal, 'a " 1.50, \\', 1, Decimal("-0.01")) for literal in literals],
    )


def test_large_order_is_parsed_without_truncation(spark):
    lines = [
        {"id": n, "sku": 'a\\"' * 20, "quantity": 1} | price("1.00")
        for n in range(5000)
    ]
    accepted_df = orders.accepted(
        create_deliveries_df(spark, [{"id": 1, "line_items": lines, "total_tax": 1.5}])
    )
    assert accepted_df.selectExpr(
        "size(detail.line_items)", "detail.total_tax"
    ).collect() == [(5000, "1.5")]


def test_priority(spark):
    shipping_titles, expected = zip(
        (["NEXT DAY air"], "HIGH"),
        (["Standard", None, "Expressway"], "HIGH"),
        (["next-day", "Next  Day", "Next\u00a0Day", "ＥＸＰＲＥＳＳ"], "NORMAL"),
        ([None], "NORMAL"),
        ([], "NORMAL"),
    )
    payloads = [
        {"id": 1, "shipping_lines": [{"title": title} for title in titles]}
        for titles in shipping_titles
    ]
    assert collect_ordered_column(
        orders.accepted(create_deliveries_df(spark, payloads)), order_map.priority()
    ) == list(expected)


def test_line_prices(spark):
    lines, expected = zip(
        (
            {"quantity": 2} | price("0.10") | discount("0.15"),
            (Decimal("0.05"), Decimal("0.03")),
        ),
        (
            {"quantity": 2} | price("0.10") | discount("0.25"),
            (Decimal("-0.05"), Decimal("-0.03")),
        ),
        ({"quantity": 3} | price("0.335"), (Decimal("1.02"), Decimal("0.34"))),
        ({"quantity": 0} | price("9") | discount("1"), (-1, None)),
        (
            {"quantity": 999999} | price("999999999.99"),
            (Decimal("999998999990000.01"), Decimal("999999999.99")),
        ),
        (price("9"), (None, None)),
    )
    lines_df = orders.line_table(
        orders.accepted(create_deliveries_df(spark, [{"id": 1, "line_items": lines}]))
    )
    assert lines_df.orderBy("line_number").select(
        "orderedLineAmount", "offerNetPrice"
    ).collect() == list(expected)


def test_replay_moves_repaired_orders_out_of_quarantine_exactly_once(spark, tmp_path):
    decimal_comma_order = {
        "id": 2,
        "name": "1,50",
        "subtotal_price": "12,50",
        "shipping_lines": [price("1,5")],
    }
    rows = [
        delivery(1, FULL_ORDER),
        *[delivery(2, decimal_comma_order)] * 2,
        delivery(3, {"id": 3, "total_tax": "1,234"}),
    ]
    data_dir = write_source_tables(tmp_path / "in", shop_orders=rows)
    out_dir = str(tmp_path / "out")
    jobs.order_ingest(spark, data_dir, out_dir)
    typed_df = Store(spark, out_dir).read(TYPED_ORDERS)
    assert typed_df.selectExpr(
        "detail.total_tax", "detail.line_items[0].quantity"
    ).collect() == [(Decimal(5), 3)]

    assert collect_ordered_column(
        jobs.order_reject_replay(spark, data_dir, out_dir), "final_reason"
    ) == [None, None, "bad_amount"]
    assert collect_ordered_column(
        jobs.order_reject_replay(spark, data_dir, out_dir), "final_reason"
    ) == ["bad_amount"]
    store = Store(spark, out_dir)
    assert store.read(RECOVERED_ORDERS).select(
        "orderNumber", "orderGrandTotal"
    ).collect() == [("1,50", 14)]
    assert collect_ordered_column(store.read(ORDER_QUARANTINE), "payload") == [
        rows[-1]["payload"]
    ]


def test_current_orders_merge_recovers_from_interruption_and_is_independent_of_split_time(
    spark, messy_dir, tmp_path
):
    out_dir = str(tmp_path)
    split_time = datetime(2023, 1, 14)
    with stopped_at_publish(2):
        jobs.order_current_merge(spark, messy_dir, split_time, out_dir)
    initial_load = Store(spark, out_dir).read(CURRENT_ORDERS).collect()
    assert initial_load and all(order.sent_at < split_time for order in initial_load)

    merged_df = jobs.order_current_merge(spark, messy_dir, split_time, out_dir)
    assert_matches_sql(merged_df, messy_dir, load_sql_statement("order_current_merge"))
    assert_same_rows(
        jobs.order_current_merge(spark, messy_dir, datetime(2000, 1, 1), out_dir),
        merged_df,
    )
