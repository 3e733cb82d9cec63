"""Small edge-case tables with many nulls, blanks, ties, duplicates and hot keys.

All names, contacts and malformed texts are synthetic. Values are drawn from short lists to force
frequent collisions.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import utc

BLANKS = [None, "", " "]
NAMES = [
    "Kaviareň & Bar, s.r.o.",
    "KAVIAREN AND BAR s r o",
    "Kaviaren\u030c & Bar, a.s.",
    "Hotel Łódź",
    "Hotel\u00a0Łodz 2",
    "🐝 Med „Alfa“ – 100%",
    'O\'Neil "Real"\r\nEstate\\',
    "Real",
    "ab",
    "-/-",
]
ACTIVITIES = [
    "Maloobchod",
    "maloobchod.",
    "Nákladná doprava",
    "Ubytovanie; ochrana osôb",
    "Estate",
    "bolt gear",
    "bolt",
    "Shopping center",
    "Výroba sviečok",
    "pílenie\tdreva",
    "sušenie byliniek",
    "Žehlenie 365",
]
TOWNS = ["Nitra", "NITRA", "Košice", " Lúky "]
LABELS = ["retail", "lodging", "logistics", "food_and_drink", "real_estate", "staffing"]
EDGE_CASE_LABELS = [None, "", " ", "Food & Drink", "retired", "a/b=ž", "007"]
NUMBERS = [*range(1, 46), 12345678, 123456789, 123456780, 0, -5]
KEYS = [f"{number:08}" for number in range(1, 61)] + ["", " ", "00000001 ", "12345678"]
DAYS = [date(1990, 5, 1), date(2025, 6, 30), date(2025, 7, 1), date(2099, 12, 31)] + [
    date(year, 12, 31) + timedelta(offset)
    for year in (2009, 2014, 2019)
    for offset in (-1, 0, 1, 2)
]
TIMES = [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in (utc(2024, 12, 31, 23), utc(2024, 11, 3, 3, 30))
    for minutes in (0, 30, 60, 90, 150, 168 * 60, 400 * 60)
    for micros in (0, 1)
]

RULES = [
    {"keyword": "Retail", "terms": ["maloobchod", "obchod"]},
    {"keyword": "Food & Drink", "terms": ["kaviareň", "KAVIAREŇ", "bar"]},
    {"keyword": "media", "terms": ["médiá", "reklama", "marketing"]},
    {"keyword": "health", "terms": ["lekár"]},
    {"keyword": "pharmacy", "terms": ["lekáreň"]},
    {"keyword": "staffing", "terms": ["hr"]},
    {
        "keyword": "Real-Estate",
        "terms": ["nehnuteľnosti", "správa nehnuteľností", "real estate"],
    },
    {"keyword": "metals", "terms": ["meď"]},
    {"keyword": "logistics", "terms": ["doprava", "nákladná doprava"]},
    {"keyword": "automotive", "terms": ["auto", "car"]},
    {"keyword": "lodging", "terms": ["hotel", "ubytovanie"]},
    {"keyword": "facility", "terms": ["správa nehnuteľností"]},
    {"keyword": "hardware", "terms": ["bolt", "gear", "rod", "plate"], "minHits": 2},
    {"keyword": "retail", "terms": ["shop", "shopping", "shopping center"]},
    {"keyword": "--", "terms": ["bar"]},
    {
        "keyword": "symbols",
        "terms": ["🐝 med", "0%", "_", 365, 0, False, None],
        "minHits": "x",
    },
]
DICTIONARIES = [
    ("sk", json.dumps({"notes": [], "rules": RULES}, ensure_ascii=False)),
    ("sk_next", json.dumps(RULES[:1:-1])),
    ("en", json.dumps(RULES[5:])),
    ("xa", '{"rules": [{"keyword": "hollow", "terms": [" "]}]}'),
    ("xb", json.dumps(RULES)[:-30]),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table, with slot B active."""
    random = Random(seed)

    def pick(values: list, edge_cases: list = (None,), edge_rate: float = 0.15):
        return random.choice(edge_cases if random.random() < edge_rate else values)

    def pick_many(values: list, max_count: int) -> list:
        return random.choices(values, k=random.randint(0, max_count))

    def make_entries(count: int, make_fields) -> list[dict]:
        return [
            {
                "entry_id": entry_id,
                "organization_id": pick([*range(1, 64), None], [7], 1 / 3),
                "effective_from": pick(DAYS),
                "effective_to": pick(DAYS, edge_rate=0.6),
                "updated_at": pick(TIMES),
                **make_fields(),
            }
            for entry_id in random.sample(range(2**40, 2**40 + count), count)
        ]

    def make_address() -> dict:
        return {
            "formatted_address": pick(["Hlavná 1, Nitra", ""], edge_rate=0.8),
            "street": pick(["Hlavná", "\u00a0Dlhá "], BLANKS, 0.5),
            "reg_number": pick([0, 12], edge_rate=0.5),
            "building_number": pick(["3A", "/5/", "/"], BLANKS, 0.5),
            "postal_code": pick(["811 01"], BLANKS, 0.5),
            "municipality": pick(TOWNS, BLANKS),
            "district": pick(TOWNS, BLANKS, 0.3),
            "country": pick(["SK"], BLANKS, 0.5),
        }

    def make_company(ico: str | None) -> dict:
        return {
            "row_type": "company",
            "ico": ico,
            "business_name": pick(NAMES, BLANKS),
            "business_activity": pick(["; ".join(pick_many(ACTIVITIES, 3))]),
            "sector": pick(ACTIVITIES[:4], BLANKS, 0.4),
            "address": pick(TOWNS, BLANKS),
            "latitude": pick([48.25], edge_rate=0.5),
            "updated_at": pick(TIMES),
        }

    def make_slot(count: int, is_active: bool) -> list[dict]:
        meta = {
            "row_type": "meta",
            "is_active": is_active,
            "batch_id": str(count),
            "row_count": 3,
        }
        keys = [*random.sample(KEYS, count), None]
        return [*map(make_company, keys), meta | {"loaded_at": TIMES[1]}]

    def with_duplicates(rows: list) -> list:
        return random.sample(rows + rows[:20], len(rows) + 20)

    emails = [f"{user}@firm.example" for user in "abcdefgh"] + ["\tA@FIRM.example "]
    phones = [f"+999 000 00{digit}" for digit in range(8)] + ["(999) 000-001"]
    return {
        "organizations": [
            {
                "id": organization_id,
                "main_activity_code_id": pick(range(1, 8)),
                "established_on": pick(DAYS[:1] + DAYS[4:8]),
                "terminated_on": pick(DAYS, edge_rate=0.85 + (organization_id == 7)),
                "deleted_at": pick(TIMES, edge_rate=0.93 + (organization_id == 7)),
                "source_register": pick(
                    ["trades", ""], edge_rate=0.07 * (organization_id != 7)
                ),
                "updated_at": pick(TIMES),
            }
            for organization_id in range(1, 61)
        ],
        "identifier_entries": with_duplicates(
            make_entries(200, lambda: {"ipo": pick(NUMBERS)})
        ),
        "name_entries": make_entries(300, lambda: {"name": pick(NAMES, BLANKS)}),
        "address_entries": make_entries(400, make_address),
        "activity_entries": with_duplicates(
            make_entries(600, lambda: {"description": pick(ACTIVITIES, BLANKS)})
        ),
        "activity_codes": list(
            enumerate(["Maloobchod", "Iné", "Iné", "", None, "Hotel"], 1)
        ),
        "keyword_dictionaries": DICTIONARIES,
        "companies_a": make_slot(50, is_active=False),
        "companies_b": make_slot(20, is_active=True),
        "company_cache": [
            {
                "ico": ico,
                "email": pick(emails, [*BLANKS, "n/a"], 0.6),
                "phone": pick(phones, [*BLANKS, "12-34"], 0.6),
                "keywords": pick(
                    [pick_many(LABELS + EDGE_CASE_LABELS, 4)],
                    [list(map(str, range(31)))],
                    0.04,
                ),
                "created_at": TIMES[0],
                "updated_at": TIMES[2],
            }
            for ico in random.sample(KEYS, 55)
        ],
        "company_feed": with_duplicates(
            [
                make_company(pick([*KEYS[20:], None], [KEYS[0]], 1 / 3))
                | {
                    "seq": seq,
                    "keywords": pick([pick_many(LABELS + BLANKS, 3)]),
                    "sent_at": pick(TIMES),
                }
                for seq in range(150)
            ]
        ),
        "client_profiles": [
            {
                "profile_id": profile_id,
                "country_code": pick(
                    ["sk", "en", "\u00a0EN "], [*BLANKS, "xa", "xb", "zz"], 0.3
                ),
                "company_name": pick(
                    [name[1:] + "x" * (profile_id % 3) for name in NAMES], BLANKS
                ),
                "website": pick(["http://shop.example"], BLANKS, 0.5),
                "city": pick(TOWNS, BLANKS),
                "targets": pick([pick_many(ACTIVITIES + BLANKS, 3)]),
                "keywords": pick([pick_many(LABELS * 2 + EDGE_CASE_LABELS, 12)]),
            }
            for profile_id in range(60)
        ],
        "documents": [
            (doc_id, pick([" ".join(pick_many(NAMES + ACTIVITIES, 40))], BLANKS))
            for doc_id in range(30)
        ],
    }
