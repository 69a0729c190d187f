"""Small, randomly generated test tables with a high rate of edge cases.

Values are drawn from short lists to produce duplicate rows, boundary dates and sort ties. The data is skewed: one
tenancy, one person and one property each account for about a third of their tables. IDs span the full 64-bit range.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from hearthline.plans.properties import PROPERTY_ATTRIBUTES

TENANCIES = [3550, 4918, 2**63 - 1, -(2**63), 0, *range(1, 26)]
PERSONS = [277418, 2**62 + 1, 2**62 + 2, -5, 0, *range(1, 70)]
PROPERTIES = [2**40, 0, *range(1, 25)]
ACCOUNTS = [2**53 + 1, 2**53 + 2, -1, *range(0, 80)]
BOUNDARY_DATES = [
    date(2011, 1, 1),
    date(2012, 2, 29),
    date(2013, 6, 1),
    date(2014, 12, 31),
    date(2018, 4, 20),
]
DAYS = [
    day + timedelta(offset) for day in BOUNDARY_DATES for offset in (-2, -1, 0, 1, 2)
] + [date(2005, 5, 5)]
# A person born 6,575 or 23,742 days before a boundary date reaches adulthood or pension age, respectively, on that date.
BIRTH_DATES = [
    day - timedelta(age_days)
    for day in DAYS
    for age_days in (0, 3000, 6575, 12000, 23742)
] + [date(1900, 1, 1)]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "ND",
    "y",
    "Y ",
    "中文",
    "😀",
    "ｚ",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "it's",
    "007",
    "a.b`c",
]
DATE_STRINGS = [
    "",
    "unknown",
    "2013-02-30",
    "0000-00-00",
    "2013-6-1",
    " 2013-06-01",
    "2013-06-01T10:00",
    "9999-12-31",
]
POSTCODES = ["QA1 2XY", "qa12xy", " QA 12 3XY ", "QB1A 9ZZ", "Q1 1AA"]
INVALID_POSTCODES = ["TBC", "", "QA1", "QA123 4XY", "ßA1 2XY", "Q2 1AA\n"]
PERSON_CODES = {
    "language": ["ENGLISH", "FRENCH"],
    "gender": ["F", "M", "X", "m"],
    "nationality": ["BRITISH", "IRISH"],
    "disabled": ["Y", "N"],
    "oap": ["Y", "N"],
    "marital_status": ["MAR", "SING", "WID"],
    "ethnic_origin": ["1", "12", "13", "2"],
    "sexual_orientation": ["HET", "BI", "not_het"],
    "at_risk_ind": ["Y", "N"],
}


class RandomDataGenerator(random.Random):
    def maybe(self, values, null_rate=0.1):
        return None if self.random() < null_rate else self.choice(values)

    def skewed(self, values, null_rate=0.05):
        return 7 if self.random() < 0.3 else self.maybe(values, null_rate)

    def code(self, values):
        return self.maybe(EDGE_CASE_STRINGS if self.random() < 0.05 else values)

    def money(self):
        return self.maybe(
            [
                Decimal(pence) / 100
                for pence in (-5000, -1, 0, 1, 1, 2500, 5000, 5000, 99999, 99999)
            ]
        )

    def rows(self, count, row_factory):
        base_rows = [row_factory() for _ in range(count)]
        return self.sample(
            base_rows + self.choices(base_rows, k=count // 8), count + count // 8
        )


def _generate_ledger(rng):
    entries = []
    for account in ACCOUNTS[:40]:
        tenancy = rng.skewed(TENANCIES)
        account_kind = rng.choice(["weekly", "monthly"])
        start_date = date(2016, 10, 31) + timedelta(rng.choice([0, 35, 200]))
        for period_index in range(rng.choice([1, 15, 30])):
            period = start_date + timedelta(
                period_index * (7 if account_kind == "weekly" else 16)
                + rng.choice([0, 0, 0, 6])
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                posted_at = datetime.combine(period, datetime.min.time()) + timedelta(
                    hours=rng.choice([0, 23, 9000])
                )
                entries.append(
                    {
                        "entry_id": rng.randrange(-(2**63), 2**63),
                        "tenancy_ref": rng.maybe([tenancy] * 20 + [1], 0.03),
                        "account_number": account,
                        "account_kind": rng.code([account_kind]),
                        "period": period,
                        "balance": rng.money(),
                        "posted_at": rng.choice(
                            [posted_at] * 20 + [datetime(2018, 1, 1)]
                        ),
                        "note": rng.maybe(EDGE_CASE_STRINGS, 0.9),
                    }
                )
    return rng.sample(entries + rng.choices(entries, k=50), len(entries) + 50)


def generate_edge_case_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = RandomDataGenerator(seed)

    def generate_person_codes():
        return {name: rng.code(values) for name, values in PERSON_CODES.items()}

    element_codes = [attribute.code for attribute in PROPERTY_ATTRIBUTES] + [
        "bed",
        "GDN ",
        "ROOF",
    ]

    def generate_property_element():
        property_ref = rng.skewed(PROPERTIES, 0)
        return {
            "property_ref": property_ref,
            "element_code": rng.choice(
                ["HCAT", "ROOF"]
                if property_ref == 7
                else element_codes + ["BED", "LPT"] * 3
            ),
            "attribute_code": rng.code(["CUR", "GN", "F"]),
            "element_numeric_value": rng.maybe([-0.0, 0.0, 1.0, 2.5]),
            "start_date": rng.maybe(BOUNDARY_DATES, 0.3),
            "element_end_date": rng.maybe(DAYS, 0.4),
        }

    return {
        "tenancies": [
            {
                "tenancy_ref": ref,
                "tenure": rng.code(["ASSURED", "SECURE"]),
                "actual_end_date": rng.maybe(DAYS, 0.5),
            }
            for ref in TENANCIES[:-3]
        ],
        "tenancy_instances": rng.rows(
            60,
            lambda: {
                "tenancy_ref": rng.maybe([*TENANCIES, 7, 7, 7]),
                "household_ref": rng.maybe(range(200)),
                "start_date": rng.maybe(DAYS),
                "successor_ind": rng.code("YN"),
                "termination_reason": rng.maybe(EDGE_CASE_STRINGS),
                "main_tenant_ind": rng.code("YYYN"),
            },
        ),
        "household_persons": rng.rows(
            300,
            lambda: {
                "household_ref": rng.randrange(200),
                "person_ref": (person_ref := rng.skewed(PERSONS)),
                "hou_refno": rng.maybe(range(20)),
                "relationship": rng.code(["TENANT", "CHILD"]),
                "tcy_refno": (
                    rng.maybe(TENANCIES[12:])
                    if person_ref in (20, 21)
                    else rng.skewed(TENANCIES[:-1])
                ),
                "tin_main_tenant_ind": rng.code("YN"),
                "tcy_act_start_date": rng.maybe(DAYS[:10] + DAYS[-1:]),
                "tcy_act_end_date": rng.maybe(DAYS, 0.6),
                "hop_start_date": rng.maybe(DAYS),
                "hop_end_date": rng.maybe(DAYS, 0.4),
            },
        ),
        "parties": [
            {
                "person_ref": ref,
                "date_of_birth": None if ref in (20, 21) else rng.choice(BIRTH_DATES),
                **generate_person_codes(),
            }
            for ref in PERSONS[:-3]
        ],
        "revenue_accounts": [
            {
                "account_number": ref,
                "tenancy_ref": rng.skewed(TENANCIES),
                "account_type": rng.code(["REN"] * 5 + ["ren"]),
            }
            for ref in ACCOUNTS[:-3]
        ],
        "hb_history": rng.rows(
            60,
            lambda: {
                "account_number": rng.skewed(ACCOUNTS),
                "award_start_date": rng.maybe(DAYS),
                "award_end_date": rng.maybe([*DAYS, date.max], 0.3),
                "weekly_amount": rng.money(),
            },
        ),
        "tenancy_holdings": rng.rows(
            40,
            lambda: {
                "tenancy_ref": rng.skewed(TENANCIES, 0),
                "property_ref": rng.maybe([*PROPERTIES, 7, 7]),
                "start_date": rng.maybe(DAYS, 0.3),
                "end_date": rng.maybe([*DAYS, date.max], 0.4),
                "account_number": rng.skewed(ACCOUNTS),
            },
        ),
        "property_addresses": rng.rows(
            30,
            lambda: {
                "property_ref": rng.choice(PROPERTIES),
                "address_refno": rng.maybe(range(9)),
                "postcode": rng.maybe(POSTCODES + INVALID_POSTCODES),
            },
        ),
        "property_elements": rng.rows(200, generate_property_element),
        "rent_ledger": _generate_ledger(rng),
        "arrears_events": [
            {
                "row_no": row_no,
                "source_file": source_file,
                "tenancy_ref": rng.skewed(TENANCIES),
                "dates_arrears": rng.maybe(
                    [f"{day}{suffix}" for day in DAYS] * 2 + DATE_STRINGS, 0.03
                ),
                "consec_months": rng.maybe([1, 5, 6, 7]),
                "consec_weeks": rng.maybe([4, 30]),
                "opening_balance": rng.money(),
            }
            for source_file, suffix in (("monthly", ""), ("weekly", " 00:00:00"))
            for row_no in range(250)
        ],
        "modelling_table": [
            {
                "row_no": row_no,
                "tenancy_ref": rng.randrange(150),
                **generate_person_codes(),
                "tenancy_type": rng.code(["weekly", "monthly"]),
                "relationship": "TENANT",
                "successor_ind": rng.code("YN"),
                "tenure": rng.code(["ASSURED", "SECURE"]),
                "housing_category": rng.code(["GN", "SH"]),
                "letting_type": rng.code(["F", "H"]),
                "current_tenancy": rng.maybe([0, 1]),
                "has_garden": rng.maybe([1]),
                "had_hb": rng.maybe([0, 1]),
                "n_beds": rng.maybe([-0.0, 0.0, 1.0, 2.0]),
                "total_months": rng.maybe(range(1, 37)),
                "percentage_in_arrears": (
                    arrears_pct := rng.maybe([0.0, 100 / 3, 50.0, 50.000001, 100.0])
                ),
                "max_consec_months": rng.maybe([0, 5, 6]),
                "longterm_arrears_num": rng.maybe([0, 1, 2]),
                "current_arrears_length": rng.maybe([0, 0, 1, 9]),
                "last_arrears_status": rng.maybe(
                    [-1, 0, 0, 1] + [int((arrears_pct or 0) > 40)] * 4
                ),
            }
            for row_no in rng.sample([*range(-5, 240), *range(2**60, 2**60 + 15)], 260)
        ],
    }
