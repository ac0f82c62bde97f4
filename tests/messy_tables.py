"""Generate small random source tables with frequent edge-case values. Only key constraints are enforced.

All data is synthetic, including the corrupted order payloads.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import NO_CAMPAIGN, discount, padded, price
from tierwright.domain import REVIEW_KPIS, Campaign, Kpi

MARKETS = ["M02", "m02", "M02 ", "", "7"]
ACCOUNT_NUMBERS = [
    *map(str, range(1, 25)),
    "7 ",
    "\t7",
    "\u00a07",
    "é",
    "\U0001f381",
    "ｚ",
    'a,"b',
    "x\r\ny",
    "\\N",
    "%0A",
]
CAMPAIGNS = [str(Campaign.parse("2020-11") + n) for n in range(28)]
INVALID_CAMPAIGNS = [
    NO_CAMPAIGN,
    "",
    "2022-13",
    "2022-00",
    "202211",
    "2022-11 ",
    "2022-08\n",
    "2022-7",
    "２０２２-11",
]
NOTES = [
    None,
    "AWS: 250",
    "AWS: -.5",
    "AWS: 0",
    "AWS: ",
    "AWS: 5.",
    "AWS: 1,5",
    "AWS: 250\n",
    "aws: 1",
    "AWS: .",
    "手動",
]
ROUND_AMOUNTS = [None, 0, -1, "-0.5", "0.5", 10, 100, "249.99", 250, 600, 1000]


class MessyTableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.accounts = [
            (market, account_number)
            for market in MARKETS
            for account_number in ACCOUNT_NUMBERS
        ]

    def build(self) -> dict[str, list[dict]]:
        return {
            "accounts": [
                self.account(*account) for account in self.most(self.accounts)
            ],
            "worklist": self.with_copies(
                [self.entry(*account) for account in self.most(self.accounts)]
            ),
            "invoices": self.with_copies(
                [self.invoice(invoice_id) for invoice_id in range(4000)]
            ),
            "campaign_sales": self.with_copies([self.booking() for _ in range(2500)]),
            "kpi_snapshot": [
                row
                for account in self.most(self.accounts)
                for row in self.snapshot(*account)
            ],
            "kpi_history": [
                row
                for account in self.most(self.accounts)
                for row in self.history(*account)
            ],
            "kpi_edits": self.with_copies(
                [self.edit(edit_id) for edit_id in self.random.sample(range(900), 600)]
            ),
            "org_units": [row for market in MARKETS for row in self.units(market)],
            "tier_ladder": [row for market in MARKETS for row in self.ladders(market)],
            "campaign_calendar": [
                row for market in MARKETS[:-1] for row in self.calendar(market)
            ],
            "market_params": [
                {"dataset": market, "parmcode": code, "pint": days}
                for market, code, days in zip(
                    MARKETS, ["REPMR0030"] * 4 + ["repmr0030"], [90, 0, None, -3, 30]
                )
            ],
            "shop_orders": self.with_copies(
                [self.delivery(delivery_id) for delivery_id in range(700)]
            ),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, share=0.12):
        return self.pick(*edge_cases) if self.random.random() < share else default

    def most(self, items, share=0.88):
        return [item for item in items if self.random.random() < share]

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def campaign(self, *edge_cases):
        return self.mostly(
            self.pick(*CAMPAIGNS, *CAMPAIGNS[-8:]), *INVALID_CAMPAIGNS, *edge_cases
        )

    def amount(self):
        return self.mostly(
            Decimal(self.random.randint(-15000, 50000)) / 100, *ROUND_AMOUNTS, share=0.4
        )

    def time(self):
        day = datetime(2023, 1, 18) - timedelta(
            days=self.random.randrange(self.pick(20, 200, 800))
        )
        day = self.mostly(
            day, datetime(2022, 10, 17), datetime(2023, 1, 8), datetime(2022, 3, 13)
        )
        return day + timedelta(
            seconds=self.pick(0, 1, 1.000001, 2, 9000, self.random.randrange(86400))
        )

    def someone(self, *edge_cases):
        """Return a random (market, account number) key, skewed so that one account gets about a third of the rows."""
        market, account_number = self.mostly(
            self.pick(*self.accounts), self.accounts[0], share=0.33
        )
        return market, self.mostly(
            padded(account_number),
            account_number,
            f" {account_number}",
            "",
            "   ",
            "stranger",
            *edge_cases,
        )

    def person(self, market, account_number):
        return {
            "dataset": market,
            "accountnumber": padded(account_number),
            "loatoassign": self.pick(None, -1, 0, 1, 2, 3, 3, 4, 5, 6, 9, 30),
            "removalreason": self.pick(0, 0, 0, 1, 9, None),
            "reappcamp": self.pick(NO_CAMPAIGN, NO_CAMPAIGN, None, self.campaign()),
        }

    def account(self, market, account_number):
        org_unit = {
            "grouplevel": self.mostly(1, 2, None),
            "groupcode": self.mostly(self.pick(*"abcdef"), "A", None),
        }
        return self.person(market, account_number) | org_unit

    def entry(self, market, account_number):
        campaign_index = self.random.randrange(-8, 0)
        return self.person(market, account_number) | {
            "currcamp": self.mostly(
                CAMPAIGNS[campaign_index], None, *INVALID_CAMPAIGNS
            ),
            "lastcampend": self.mostly(
                CAMPAIGNS[campaign_index - 1], None, *INVALID_CAMPAIGNS
            ),
            "purpose": self.campaign(None),
            "lastinvoice": self.pick(None, self.time(), self.time()),
        }

    def invoice(self, invoice_id):
        (market, account_number), invoiced_at, amount = (
            self.someone(None),
            self.time(),
            self.amount(),
        )
        return {
            "invoice_id": invoice_id,
            "dataset": market,
            "invoiceaccount": account_number,
            "invoicedate": self.mostly(invoiced_at, None),
            "invoiceamount": amount,
            "invoicetype": self.mostly(1, 2, 3, None),
            "purpose": self.mostly(
                f"{invoiced_at:%Y-%m}", None, self.campaign(), *INVALID_CAMPAIGNS
            ),
            "awardsales": self.mostly(amount, self.amount()),
            "postedat": invoiced_at + timedelta(days=self.pick(0, 0, 0, 1, 60)),
        }

    def booking(self):
        market, account_number = self.someone()
        return {
            "dataset": market,
            "accountnumber": account_number,
            "campaign": self.campaign(),
            "awardsales": self.amount(),
        }

    def value_of(self, kpi_code):
        if kpi_code in (Kpi.CURRENT_CYCLE, Kpi.PREVIOUS_CYCLE):
            return self.mostly(
                self.pick(1, 2, 3, 4, 4, 5, 16), None, None, 0, "3.5", "4.99", 17
            )
        if kpi_code in (Kpi.OFFICIAL_TIER, Kpi.FIRST_TIME_TIER, Kpi.ACHIEVED_TIER):
            return self.mostly(self.pick(1, 2, 2, 3, 4), None, None, "2.5", -1)
        return self.amount()

    def snapshot(self, market, account_number):
        for kpi_code in self.most(
            [*map(str, Kpi), "segment", "CONTACT_NOTE"], share=0.8
        ):
            values = {
                "kpi_val_nr": self.value_of(kpi_code),
                "kpi_val_txt": self.pick(None, None, "20230401", ""),
            }
            yield {
                "dataset": market,
                "accountnumber": account_number,
                "kpi_cd": kpi_code,
                "campaign": self.campaign(None),
            } | values

    def history(self, market, account_number):
        for kpi_code in [*map(str, REVIEW_KPIS), "segment"]:
            for campaign in self.most(CAMPAIGNS, share=self.pick(0.1, 0.8)) + self.most(
                INVALID_CAMPAIGNS, 0.1
            ):
                values = {
                    "kpi_value": self.value_of(kpi_code),
                    "kpi_log": self.pick(*NOTES),
                }
                yield {
                    "dataset": market,
                    "accountnumber": account_number,
                    "kpi_cd": kpi_code,
                    "campaign": campaign,
                } | values

    def edit(self, edit_id):
        market, account_number = self.someone(None)
        return {
            "edit_id": edit_id,
            "dataset": market,
            "accountnumber": account_number,
            "kpi_cd": self.mostly(
                str(self.pick(*REVIEW_KPIS)), None, "", "segment", "NEW_CODE"
            ),
            "campaign": self.campaign(None),
            "kpi_val_nr": self.amount(),
            "kpi_val_txt": self.pick(*NOTES),
            "kpi_log": self.pick(*NOTES),
            "edited_at": datetime(2022, 12, self.pick(1, 2, 3)),
        }

    def units(self, market):
        """Yield org units with random parents, so the hierarchy has cycles, skipped levels and dangling references."""
        keys = [(level, code) for level in (1, 2) for code in "abcdef"]
        for level, code in keys:
            parent = self.mostly(
                self.pick(*keys), (None, None), (1, None), (9, "a"), share=0.25
            )
            yield {
                "dataset": market,
                "unitlevel": level,
                "levelcode": code,
                "status": self.mostly(0, 1, None),
                "mailplan": self.mostly(self.pick("A", "A", "B", "C"), "a", None),
                "parentlevel": parent[0],
                "parentcode": parent[1],
            }

    def ladders(self, market):
        for cycle in self.most(range(1, 17)):
            for tier, threshold in self.most(list(enumerate([0, 100, 250, 600, 1000]))):
                threshold = self.mostly(threshold, *ROUND_AMOUNTS)
                yield {
                    "dataset": market,
                    "cycle_id": cycle,
                    "rep_segment": tier,
                    "sales_threshold": threshold,
                }

    def calendar(self, market):
        for campaign in self.most([*CAMPAIGNS[2:], "2023-03"]):
            end_date = date.fromisoformat(f"{campaign}-28") + timedelta(
                days=self.pick(-5, 0, 3, 6)
            )
            yield {
                "dataset": market,
                "campnumber": campaign,
                "enddate": self.mostly(end_date, None, date(2022, 6, 30)),
            }
        for campaign in INVALID_CAMPAIGNS:
            yield {
                "dataset": market,
                "campnumber": campaign,
                "enddate": date(2021, 5, self.pick(1, 9)),
            }

    def number(self, default, *edge_cases):
        return self.mostly(
            default,
            None,
            "",
            "n/a",
            "1,234.50",
            "1.",
            ".5",
            " 1",
            "1e3",
            "1\n",
            True,
            *edge_cases,
            share=0.02,
        )

    def money_text(self):
        default = self.pick(
            "10.00", "3.335", "-0.005", "0", "007", 12.5, 3, "999999999.99", 12345678.9
        )
        return self.mostly(
            self.number(default, "1000000000", "1,234", "1000000000,5"),
            "12,50",
            "-3,5",
            share=0.015,
        )

    def several(self, factory):
        elements = [
            self.mostly(factory(), None, {}, share=0.04)
            for _ in range(self.pick(0, 1, 1, 2, 3))
        ]
        return self.mostly(
            self.mostly(elements, None), "text", "", {}, [7], [[]], share=0.01
        )

    def taxes(self):
        def make_tax_line():
            rate = self.number(
                self.pick(0.2, "0.2", 0.0005, "0.1234565"), "1000", "0,2"
            )
            return {
                "title": self.pick("VAT", "vat", None),
                "price": self.money_text(),
                "rate": rate,
            }

        return {"tax_lines": self.several(make_tax_line)}

    def line(self):
        quantity = self.number(self.pick(1, 2, 3, 7, 0, -2, "4"), 1.5, 2.0, 1000000)
        item = {
            "id": self.pick(1, "x", None),
            "sku": self.pick(*"abcdeé", "A", "", None),
            "quantity": quantity,
        }
        amounts = self.mostly(price(self.money_text()), {}, {"price_set": None})
        amounts |= self.pick({}, discount(self.money_text()))
        return item | amounts | self.taxes()

    def shipping(self):
        title = self.pick(
            "Standard",
            "NEXT DAY air",
            "Expressway",
            "next-day",
            "Next\u00a0Day",
            "EXPREſſ",
            "",
            None,
        )
        return {"title": title} | price(self.money_text()) | self.taxes()

    def delivery(self, delivery_id):
        detail = {
            "id": self.mostly(
                self.pick(1, self.random.randrange(40), str(self.random.randrange(40))),
                "",
                " ",
                None,
            ),
            "name": self.pick("#1", "", 'say "hi"\n', 5, {"odd": [1]}),
            "currency": self.pick("EUR", "EUR", "eur", None),
            "created_at": self.mostly(
                "2022-11-30T23:30:00-05:00",
                "2022-02-30T",
                "2022-1-5",
                "",
                "2020-02-29",
                None,
            ),
            "financial_status": self.pick(
                "pending", "authorized", "paid", "paid", "Paid", "voided", None
            ),
            "gateway": self.pick("card", "", None),
            "subtotal_price": self.money_text(),
            "total_tax": self.money_text(),
            "customer": self.mostly(
                {"id": self.pick(1, 1, "1", 2, 3, None)}, None, {}, None, "someone"
            ),
            "discount_codes": self.several(
                lambda: {"code": self.pick("TEN", "ten", " TEN", "", None)}
            ),
            "line_items": self.several(self.line),
            "shipping_lines": self.several(self.shipping),
            self.pick("note", "Name", "a.b", ""): self.pick(
                None, "null", [], {"id": 1}
            ),
        }
        payload = json.dumps(
            {"detail": dict(self.most(detail.items(), share=0.96))},
            indent=self.pick(None, None, 1),
        )
        malformed_payloads = [
            None,
            "",
            "null",
            "[]",
            "7",
            "{}",
            '{"detail":[]}',
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
        ]
        sent_at = self.pick(
            datetime(2022, 3, 12), datetime(2022, 11, 25), datetime(2023, 1, 13)
        ) + timedelta(
            hours=self.pick(0, 2, 24, 26, 48), seconds=self.pick(0, 0, 0.5, 1800)
        )
        return {
            "delivery_id": delivery_id,
            "market_code": self.pick(*MARKETS),
            "sent_at": sent_at,
            "received_at": sent_at + timedelta(seconds=self.pick(1, 3600, 3600.5, 3e7)),
            "payload": self.mostly(
                payload, *malformed_payloads, payload.replace('"', "'"), f" {payload}\n"
            ),
        }
