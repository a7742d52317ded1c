"""Synthetic input tables with low-cardinality columns, so ties, duplicates, nulls and boundary values are frequent.

Some payloads and log lines are intentionally malformed.
"""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from tests.made_up import LOG_FORMAT, at, make_log_line
from watchfloor.plans.metrics import dashboards

SAMPLE_IP_ADDRESSES = ["203.0.113.66"] * 4 + [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.10",
    "2001:db8::1",
    "é",
    "😀",
    "～",
    "",
    None,
]
HOSTS = ["bastion.example"] * 3 + ["Web", "web", "db", "", None]
USERS = ["svc_storefront"] * 3 + ["dba_user", "DBA_USER", "unknown", "", None]
PATHS = [
    "/",
    "/a",
    "/b",
    "/Z",
    "/thé",
    "/a,b=c",
    "/login",
    "/login",
    "/admin/",
    "/login?next=x",
    "/.env",
    "",
    None,
]
STATUSES = [200] * 8 + [
    302,
    399,
    400,
    401,
    403,
    499,
    500,
    500,
    599,
    600,
    99,
    1000,
    -1,
    None,
]
USER_AGENTS = ["Browser/1.0"] * 6 + [
    "SQLMap/1, with Nikto",
    "Townmapper",
    "zgrab",
    "",
    None,
]
SEVERITIES = [
    "CRITICAL",
    "CRITICAL",
    "HIGH",
    "HIGH",
    "MEDIUM",
    "LOW",
    "critical",
    "",
    None,
]
HOST_RULE_IDS = ["5720"] * 3 + [
    "5503",
    "5700",
    "5710",
    "5710",
    "5402",
    "5902",
    "550",
    "553",
    "31151",
    "1",
    "",
    None,
]
DESCRIPTIONS = [
    "web-SHELL found",
    "shells",
    "db_shell",
    "Accès REFUSÉ (shell)",
    "refusé",
    "",
    None,
]
SQL_STATEMENTS = [
    "SELECT * FROM clients",
    "select * from (paiements) join employes, contrats;" + " 😀" * 80,
    "SELECT * FROM contrats -- nowhere",
    "SELECT nom FROM clients WHERE id IN (1, 2 ,3,'x''y')",
    "SELECT 1 FROM public.clients JOIN from ;employes, JOIN 2x JOIN dépôts",
    "UPDATE contrats SET contenu = 'open",
    " create table t as select * from pg_roles",
    "INSERT INTO paiements(id) VALUES (?, 12)",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"[]",
    b"null",
    b"7",
    b"plain text",
    b'{"status": 4',
    b'{"action": "view"} x',
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "web_requests": generator.feed(generator.web_rows()),
        "shop_messages": generator.feed([generator.click() for _ in range(500)]),
        "sql_audit": generator.feed(generator.audit_rows()),
        "host_alerts": generator.feed(
            [generator.timed(generator.host_alert) for _ in range(500)]
        ),
        "siem_messages": generator.feed([generator.forwarded() for _ in range(1200)]),
        "access_log": generator.log_rows(),
        "metric_samples": generator.samples(),
        "client_accounts": [{"id": 3 * n - 10} | generator.client() for n in range(60)],
        "client_intake": [
            {"intake_id": 7 * n - 20} | generator.client() for n in range(200)
        ],
        "paiements": [
            generator.record(n, "statut", ["validé", "validé", "Validé"], "montant")
            for n in range(230)
        ],
        "contrats": [
            generator.record(n, "type_contrat", ["auto", "Auto"], "valeur")
            for n in range(40)
        ],
        "employes": [
            generator.record(n, "departement", ["Ventes", ""], "salaire")
            for n in range(200)
        ],
        "sign_in_alerts": generator.feed(
            [generator.timed(generator.sign_in) for _ in range(500)]
        ),
    }


class _RandomDataGenerator(Random):
    def moment(self) -> float:
        """Return seconds from midnight, quantized so many rows are exactly one threshold or lookback window apart."""
        day = self.choice([0] * 12 + [-2, 1, 2])
        return (
            day * 86400
            + 30 * self.randrange(-25, 25)
            + self.choice([0, 0, 0, 0, 4, 9.999999, 1800])
        )

    def time_text(self, seconds: float, log_form: bool = False) -> str | None:
        if self.random() < 0.05:
            return self.choice(
                [
                    None,
                    "",
                    "2025-03-01",
                    "2025-02-30T00:00:00Z",
                    "30/Feb/2025:00:00:00 +0000",
                ]
            )
        local_time = at(seconds).astimezone(
            timezone(timedelta(minutes=self.choice([0, 60, -300, 330])))
        )
        return local_time.strftime(LOG_FORMAT) if log_form else local_time.isoformat()

    def timed(self, make_row, seconds: float | None = None, **fields) -> dict:
        seconds = self.moment() if seconds is None else seconds
        delay = self.choice([0] * 12 + [0.5, 60, 120, 120.001, -120, -121, 4000])
        return make_row(seconds) | {"received_at": at(seconds + delay)} | fields

    def feed(self, rows: list[dict]) -> list[dict]:
        offsets = [-40, 0, 2**40 - 70]
        for row in rows:
            partition = self.choice([0, 0, 0, 1, 2])
            offsets[partition] += self.choice([1] * 20 + [2, 5, 33, 2**21])
            row.update(msg_partition=partition, msg_offset=offsets[partition])
        delivered = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(delivered)
        return delivered

    def request(self, seconds: float) -> dict:
        return {
            "ip": self.choice(SAMPLE_IP_ADDRESSES),
            "ts": self.time_text(seconds, log_form=True),
            "method": self.choice(["GET"] * 6 + ["POST", "POST", "post", "", None]),
            "path": self.choice(PATHS),
            "status": self.choice(STATUSES),
            "bytes": self.choice([0, 1023, 2**33, None]),
            "ua": self.choice(USER_AGENTS),
        }

    def web_rows(self) -> list[dict]:
        rows = [self.timed(self.request) for _ in range(900)]
        for seconds in (-20, -10, 0, 10, 30):
            for ip in self.sample(["a", "b", "c", "d", "203.0.113.66"], 4):
                flood_fields = {
                    "ip": ip,
                    "method": "GET",
                    "path": "/login",
                    "status": self.choice([200, 503]),
                }
                rows += [
                    self.timed(self.request, seconds, **flood_fields)
                    for _ in range(self.randrange(48, 75))
                ]
        for ip in ("guesser", ""):
            seconds = -400
            for _ in range(120):
                seconds += self.choice([0, 1, 1, 2, 5] * 5 + [60, 60, 61])
                status = self.choice([401] * 20 + [403] * 9 + [302, 500])
                rows.append(
                    self.timed(
                        self.request,
                        seconds,
                        ip=ip,
                        method="POST",
                        path="/admin/",
                        status=status,
                    )
                )
        return rows

    def log_rows(self) -> list[dict]:
        lines = [
            make_log_line(**row | {"bytes": row["bytes"] or "-"})
            for row in self.web_rows()
        ]
        lines += [f" \t{line} rt=5ms " for line in self.sample(lines, 20)]
        lines += [line[: self.randrange(len(line))] for line in self.sample(lines, 20)]
        lines += [
            "",
            make_log_line(bytes=2**63),
            make_log_line(ua='a \\"b\\" ] c'),
            make_log_line(path='/"q"'),
        ]
        return [
            {"log_file": f"web{n % 2}.log", "line_no": n // 2 + 1, "line": line}
            for n, line in enumerate(lines)
        ]

    def encoded(self, payload: dict) -> bytes | None:
        if self.random() < 0.04:
            return self.choice(MALFORMED_PAYLOADS)
        included_fields = {
            name: value
            for name, value in payload.items()
            if value is not None or self.random() < 0.5
        }
        return json.dumps(
            included_fields | {"extra": [{}]}, ensure_ascii=self.random() < 0.5
        ).encode()

    def click(self) -> dict:
        def make_message(seconds: float) -> dict:
            payload = {
                "event_id": self.choice([f"e{self.randrange(300)}"] * 8 + ["", None]),
                "session_id": self.choice(
                    [f"s{self.randrange(50)}"] * 6 + ["robot", "robot", "", None]
                ),
                "page": self.choice(PATHS),
                "action": self.choice(
                    ["view", "add_to_cart", "purchase"] * 3
                    + ["View", "view ", "", None]
                ),
                "price": self.choice(
                    [0, 40, 2.675, -0.005, 19.99, 1e3, None, None, "12,50"]
                ),
                "ts": self.time_text(seconds),
            }
            key = self.choice([b"u1", b"u2", "é".encode(), b"unknown", b"", None])
            return {"msg_key": key, "msg_value": self.encoded(payload)}

        return self.timed(
            make_message, self.choice([self.moment(), self.randrange(-8, 8) * 10])
        )

    def statement(self, seconds: float) -> dict:
        low, high = (f"K{self.randrange(150):03}" for _ in range(2))
        range_query = (
            f"SELECT nom FROM clients WHERE numero_client BETWEEN '{low}' AND '{high}'"
        )
        return {
            "user_db": self.choice(USERS),
            "ip_source": self.choice(SAMPLE_IP_ADDRESSES),
            "query_text": self.choice([*SQL_STATEMENTS, range_query]),
            "query_type": self.choice(
                ["SELECT"] * 4 + ["DROP", "drop", "", None, None]
            ),
            "scenario": self.choice(["normal"] * 6 + ["recon", "Normal", None, None]),
            "rows_returned": self.choice([0, 1, 250, 500, 501, -3, None]),
            "duration_ms": self.choice([1, 70, None]),
            "ts": self.time_text(seconds),
        }

    def audit_rows(self) -> list[dict]:
        rows = [self.timed(self.statement) for _ in range(500)]
        rows += [
            self.timed(self.statement, day * 86400 + 4)
            for day in (-1, 0, 1, 2)
            for _ in range(90)
        ]
        rows += [
            self.timed(self.statement, 30 * n, user_db="patient", rows_returned=500)
            for n in range(-9, 9)
        ]
        offset = 0
        for n in range(90):
            page_size = self.choice([0, 10, 50])
            query = (
                f"SELECT nom\nFROM clients LIMIT {page_size} OFFSET {offset:03}"
                + self.choice([""] * 30 + ["\n"])
            )
            rows.append(
                self.timed(
                    self.statement, 20 * (n // 2) - 300, user_db=None, query_text=query
                )
            )
            offset += page_size
        return rows

    def sign_in(self, seconds: float) -> dict:
        data = {
            "srcip": self.choice(SAMPLE_IP_ADDRESSES),
            "dstuser": self.choice([*USERS, *map(str, range(40))]),
        }
        return self.host_alert(seconds) | {
            "rule": {"id": self.choice(["5710"] * 6 + ["90105", "90101"])},
            "data": data,
        }

    def host_alert(self, seconds: float) -> dict:
        internal_ips = [f"10.0.0.{self.randrange(60)}" for _ in range(2)]
        rule = {
            "id": self.choice(HOST_RULE_IDS),
            "level": self.choice([3, 4, 6, 7, 9, 10, None]),
            "description": self.choice(DESCRIPTIONS),
            "groups": self.choice([["b", "a"], [], None]),
        }
        agent = {
            "name": self.choice(HOSTS),
            "ip": self.choice([internal_ips[0]] * 8 + ["", None]),
        }
        data = {
            "srcip": self.choice(SAMPLE_IP_ADDRESSES + [internal_ips[1]] * 10),
            "dstuser": self.choice(USERS),
            "file": self.choice(['/etc/"a"', "/etc/é", "/ETC/é", "", None]),
            "sha1_after": self.choice(["aa", "bb", "", None]),
        }
        structs = {"rule": rule, "agent": agent, "data": data}
        nullable_structs = {
            name: struct if self.random() > 0.03 else None
            for name, struct in structs.items()
        }
        return nullable_structs | {"timestamp": self.time_text(seconds)}

    def alert(self, seconds: float, rules: list[str]) -> dict:
        return {
            "severity": self.choice(SEVERITIES),
            "rule": self.choice([*rules, "", None]),
            "description": self.choice(DESCRIPTIONS),
            "window_start": self.time_text(seconds),
            "ip": self.choice(SAMPLE_IP_ADDRESSES),
            "user_db": self.choice(USERS),
            "tables": self.choice(
                [["paiements", "clients"], [], None] * 3 + ["clients"]
            ),
        }

    def forwarded(self) -> dict:
        def make_message(seconds: float) -> dict:
            payloads = {
                "security-alerts": self.alert(
                    seconds,
                    ["SUSPICIOUS_PATH"] * 2 + ["HIGH_REQUEST_RATE", "TABLE_DUMP"],
                ),
                "db-alerts": self.alert(
                    seconds, ["TABLE_DUMP", "DB_RECON", "RECON_TO_EXFIL"]
                ),
                "web-logs": self.request(seconds)
                | self.choice([{}] * 9 + [{"status": "404"}, {"status": 404.5}]),
                "wazuh-alerts": self.host_alert(seconds)
                | self.choice([{}] * 20 + [{"data": []}, {"rule": "5720"}]),
            }
            topic = self.choice(list(payloads))
            return {
                "topic": self.choice([topic] * 20 + [topic.upper()]),
                "msg_value": self.encoded(payloads[topic]),
            }

        return self.timed(make_message)

    def samples(self) -> list[dict]:
        series = [
            (selector.metric, dict(selector.labels))
            for selector in dashboards.PARTITION_SERIES
        ]
        series += [(gauge.metric, {}) for gauge in dashboards.BROKER_GAUGES]
        series += [
            (
                dashboards.LAG_METRIC,
                {"topic": "db-alerts", "consumergroup": "db-analyst"},
            )
        ]
        series += [
            (dashboards.LAG_METRIC, {}),
            (dashboards.OFFSET, {"topic": None}),
            ("other", {}),
        ]
        values = [
            0,
            0.3,
            0.7,
            1,
            3,
            5,
            10,
            50,
            99.5,
            100,
            100,
            500,
            1000,
            1e5,
            None,
            float("nan"),
            float("-inf"),
        ]
        rows = []
        for metric, labels in series * 120:
            label_pairs = [
                *labels.items(),
                *self.choice([[], [("a", None)], [("a", "1"), ("a-b", "")]]),
            ]
            self.shuffle(label_pairs)
            seconds = 15 * self.randrange(-40, 40) + self.choice([0] * 9 + [0.000001])
            rows.append(
                {
                    "ts": at(seconds),
                    "metric": metric,
                    "labels": label_pairs,
                    "value": self.choice(values),
                }
            )
        return rows

    def client(self) -> dict:
        return {
            "email": self.choice(
                [f"c{self.randrange(150)}@shop.example"] * 6
                + ["none@shop.example", "", None]
            ),
            "numero_client": self.choice([f"K{self.randrange(150):03}"] * 6 + [None]),
            "created_at": self.choice(
                [datetime(2024, 12, 31, 23, 59, 59), datetime(2025, 1, 1), None]
            ),
        }

    def record(
        self, number: int, category_col: str, categories: list[str], amount_col: str
    ) -> dict:
        amount = self.choice(
            [*map(Decimal, ["999.99", "1000.00", "5000.00", "5000.01", "-0.07"]), None]
        )
        client_id = self.choice([2, 2, 3 * self.randrange(70) - 10, None])
        return {
            "id": 5 * number - 9,
            "client_id": client_id,
            category_col: self.choice([*categories, None]),
            amount_col: amount,
        }
