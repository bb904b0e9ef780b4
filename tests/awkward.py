"""Generate small test tables with a high density of edge cases. All values are synthetic.

Values are sampled from small pools, so ties, duplicates, shared phone numbers, reciprocal transfers,
cycles and events exactly on a window boundary are all common. The data is skewed towards one sender,
one id and one phone number.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    agent,
    block,
    to_csv_bytes,
    landing_file,
    operator,
    make_msisdn,
    transfer,
    write_tables,
)
from walletlake.datasets import DATASETS

_DELIVERY_DATES = [
    date(2026, 1, 31),
    date(2026, 2, 1),
    date(2026, 3, 15),
    date(2026, 3, 16),
]
_EXTRACT_DATES = [
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 2, 28),
    date(2026, 3, 1),
]
# Events cluster around two month boundaries, a daylight saving transition and the end of the period.
_PEAK_TIMES = [
    datetime(2026, 2, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 5, 30),
    datetime(2026, 4, 1),
]
_EDGE_CASE_TIMESTAMPS = [
    "2026-02-30 10:00:00",
    "2026-02-01 24:00:00",
    "2026-02-01",
    " 2026-02-01T00:00:00.1234567Z\n",
    "2026-2-1 1:00:00",
    "2026-02-01 00:00",
    "0000-01-01",
    "1969-12-31 23:59:59.5",
    "2036-01-01",
    "",
    "0001-01-01 00:00:00",
    "1970-01-01",
    "9999-12-31 23:59:59",
]
_EDGE_CASE_NUMBERS = [
    "-5",
    "0",
    "1000",
    "1000.01",
    "1e2",
    " 100.00\t",
    "+.5",
    "333.335",
    "1e400",
    "NaN",
    "5d",
    "1,5",
    "9" * 400,
]
_EDGE_CASE_DATES = [
    "1919-12-31",
    "1920-01-01",
    "2026-04-01",
    "2026-04-02",
    "9999-12-31",
    "1990",
    "0000-00-00",
]


class _EdgeCaseGenerator(random.Random):
    def one(self, common_values: list, edge_cases: list = (), chance: float = 0.08):
        """Sample a common value or, with probability ``chance``, an edge case or null."""
        return self.choice(
            [*edge_cases, None] if self.random() < chance else common_values
        )

    def number(self, wallet_index: int) -> str | None:
        msisdn = make_msisdn(wallet_index)
        variants = [
            f"00{msisdn[1:]}",
            msisdn[1:],
            f" {msisdn[:4]} {msisdn[4:]}",
            f"{msisdn}\n",
        ]
        malformed = [
            f"{msisdn[:4]}\xa0{msisdn[4:]}",
            " ",
            "00" + "7" * 30,
            "+٢١٠٠٠٠٠٠٠٠٠١",
        ]
        return self.one([msisdn], variants + malformed)

    def time(self, timestamp: datetime) -> str | None:
        local_time = timestamp - timedelta(hours=3, minutes=30)
        variants = [
            f"{timestamp}",
            f"{timestamp.isoformat()}Z",
            f"{local_time.isoformat()}-03:30",
        ]
        return self.one(variants, _EDGE_CASE_TIMESTAMPS, 0.05)

    def transaction(self, index: int) -> dict:
        step_seconds = self.choice([30, 30, 30, 60, 1800, 6 * 3600])
        offset = timedelta(
            seconds=step_seconds * self.randint(-14, 14),
            microseconds=self.random() < 0.2,
        )
        initiated_at = self.choice(_PEAK_TIMES) + offset
        sender, receiver = (
            self.choice([0, 0, 1, 2, self.randrange(30)]) for _ in range(2)
        )
        types = ["TRANSFER"] * 6 + ["DEPOSIT", "WITHDRAWAL", "PAYMENT", "AIRTIME"]
        return {
            "transaction_id": self.one(
                [f"T{index}"], ["hot"] * 6 + ["", "T\U0001f600", "T￮"]
            ),
            "transaction_ref": self.one(["r1", "r2"], ['a "quoted",\r\nline']),
            "transaction_type": self.one(types, ["transfer"]),
            "sender_msisdn": self.number(sender),
            "receiver_msisdn": self.number(receiver),
            "agent_id": self.one(
                [None, None, *(f"A{n}" for n in range(6))], ["A9", "a1"]
            ),
            "amount": self.one(["100", "100.0", "400.10"], _EDGE_CASE_NUMBERS, 0.15),
            "currency": self.one(["XOF", "GNF"], ["xof"]),
            "fees": self.one(["1.50", "0"], _EDGE_CASE_NUMBERS),
            "operator_code": self.one(["OP", "OP", "OQ"], ["OR", "op"]),
            "country_code": self.one(["XA", "XB"]),
            "transaction_status": self.one(
                ["SUCCESS"] * 5 + ["FAILED", "PENDING"], ["SUCCESS "]
            ),
            "initiated_at": self.time(initiated_at),
            "completed_at": self.time(
                initiated_at + timedelta(seconds=self.randint(-2, 20) / 4)
            ),
            "channel": self.one(["USSD", "APP"]),
            "device_imei_hash": self.one(
                [f"d{sender // 2}"], ["0" * 16, f"d{sender // 3}"]
            ),
            "error_code": self.one([None, "E1", "E2", "é"]),
            "partner_merchant_id": self.one([None, "M1"]),
            "delivery_date": self.choice(_DELIVERY_DATES),
        }

    def customer(self, index: int) -> dict:
        return {
            "customer_id": self.one([f"C{index}"], ["c1"], 0.03),
            "msisdn": self.number(self.choice([index, index, index // 2, 5])),
            "first_name": self.one(["Éla", " ÉLA", "Ela", "Bo", "Cy"], [" "]),
            "last_name": self.one(["N'Da", "n'da\t", "Oro"]),
            "birth_date": self.one(
                ["1990-05-01", " 1990-05-01", "1971-11-30"], _EDGE_CASE_DATES, 0.2
            ),
            "kyc_level": self.one(["LEVEL_1", "LEVEL_2"]),
            "registration_date": self.one(
                ["2025-12-31", "2026-02-01"], _EDGE_CASE_DATES
            ),
            "country_code": self.one(["XA", "XB"]),
            "region": self.one(["North", "South"]),
            "customer_status": self.one(["ACTIVE", "SUSPENDED", "CLOSED"]),
            "account_balance": self.one(["100", "1e2", "-7.25"], _EDGE_CASE_NUMBERS),
            "delivery_date": self.choice(_DELIVERY_DATES),
        }

    def agent(self, index: int) -> dict:
        return {
            "agent_id": f"A{index}" if index < 7 else None,
            "agent_name": self.one(["Kiosk", "Stall"]),
            "operator_code": self.one(["OP"], ["OZ"], 0.3),
            "country_code": "XA",
            "region": self.one(["North"], chance=0.4),
            "city": self.one(["Port", "Hill"]),
            "latitude": self.one([f"{index * 0.3:.1f}"], ["north", "91"], 0.4),
            "longitude": self.one(["-2.5"], chance=0.2),
            "onboarding_date": self.one(["2025-01-01"], _EDGE_CASE_DATES, 0.3),
            "agent_status": "ACTIVE",
            "commission_tier": self.one(["T1", "T2"]),
            "delivery_date": self.choice(_DELIVERY_DATES),
        }

    def rate(self, index: int) -> dict:
        rate_dates = ["2026-01-31", "2026-02-01", "2026-02-27", "2026-03-08"]
        return {
            "rate_date": self.one(rate_dates, ["soon"]),
            "exchange_rate": self.one(
                ["0.065", "6.5e-2", "0.07"], ["0", "-1", "n.a."], 0.3
            ),
            "delivery_date": _DELIVERY_DATES[index % 2],
        }

    def varied(self, row: dict, other_row: dict) -> dict:
        """Copy a row, replacing up to three non-key columns with values from ``other_row``."""
        changed_columns = self.sample(
            list(row)[1:], self.randint(0, min(3, len(row) - 1))
        )
        return {**row, **{name: other_row[name] for name in changed_columns}}

    def with_repeats(self, make_row, num_base_rows: int) -> list[dict]:
        rows = [make_row(index) for index in range(num_base_rows)]
        for index in range(num_base_rows // 2):
            redelivered_row = self.varied(self.choice(rows), make_row(index))
            rows.append(
                {**redelivered_row, "delivery_date": self.choice(_DELIVERY_DATES)}
            )
        return rows


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "wallet_transactions": generator.with_repeats(generator.transaction, 1200),
        "wallet_customers": generator.with_repeats(generator.customer, 40),
        "wallet_agents": generator.with_repeats(generator.agent, 9),
        "fx_rates": generator.with_repeats(generator.rate, 12),
        "wallet_operators": [
            operator("OP", transaction_limit_daily="200"),
            operator("OP", delivery_date=_DELIVERY_DATES[0]),
            operator("OQ", transaction_limit_daily="5e2"),
            operator("OQ", transaction_limit_daily="400.1"),
            operator(
                "OR", transaction_limit_daily="none", transaction_limit_monthly=None
            ),
            operator(None),
        ],
    }
    # Add impossible travel explicitly: random data rarely puts a wallet at distant agents in a short time.
    for agent_index, offset_seconds in enumerate([0, 0, 60, 7200, 7260]):
        agent_id = f"far{agent_index}"
        tables["wallet_agents"].append(
            agent(agent_id, latitude=str(agent_index), longitude="0")
        )
        withdrawal = transfer(
            agent_id,
            3,
            4,
            offset_seconds,
            agent_id=agent_id,
            transaction_type="WITHDRAWAL",
        )
        tables["wallet_transactions"].append(withdrawal)

    extracts, customers = [], generator.with_repeats(generator.customer, 26)
    for day in _EXTRACT_DATES:
        customers = [
            generator.varied(row, generator.customer(index))
            for index, row in enumerate(customers)
        ]
        extracts += [
            {**row, "delivery_date": day}
            for row in customers
            if generator.random() < 0.85
        ]
    extracts.append(
        {**customers[0], "birth_date": None, "delivery_date": date(2026, 3, 20)}
    )

    files = [
        landing_file(0, None),
        landing_file(1, b"agent_id\nA9,surplus\n", "agents"),
    ]
    for day in _DELIVERY_DATES:
        for dataset in DATASETS:
            rows = [row for row in tables[dataset.table] if row["delivery_date"] == day]
            metadata = {"batch_id": f"B{day}", "delivery_date": day}
            files.append(
                landing_file(
                    len(files), to_csv_bytes(dataset, rows), dataset.name, **metadata
                )
            )
    reviews = [
        {
            "review_id": index,
            "transaction_id": f"T{generator.randrange(25)}",
            "reviewed_at": datetime(2026, 4, generator.randint(1, 2)),
            "is_fraud": generator.choice([True, False, None]),
        }
        for index in range(50)
    ]
    prefixes = ["+2100", "002100", "210 000", "+210", make_msisdn(1), None]
    tables["number_prefixes"] = [
        block(
            generator.choice(prefixes),
            generator.choice(["OP", "OQ", " or", "OX", None]),
            day,
        )
        for day in _DELIVERY_DATES * 6
    ]
    return write_tables(
        folder,
        **tables,
        customer_extracts=extracts,
        landing_files=files,
        fraud_reviews=reviews,
    )
