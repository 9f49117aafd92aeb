"""Generate small random tables with far more data quality issues than production data.

All data, including email addresses and tax references, is synthetic. Values are sampled from small
pools so that nulls, ties, duplicates, boundary values and key collisions all occur together.
"""

from datetime import datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from amberline.queries.defaults import RUN_DATE
from amberline.sources import monitored, schemas
from amberline.sources.tables import Table
from tests.support.rows import append_rows

ORDERS = Table(
    "orders",
    {"o_orderkey": "bigint", "o_totalprice": "double", "o_orderdate": "timestamp"},
)
LINEITEM = Table(
    "lineitem",
    {"l_orderkey": "bigint", "l_discount": "double", "l_shipdate": "timestamp"},
)
CUSTOMER = Table("customer", {"c_acctbal": "double"})
SUPPLIER = Table("supplier", {"s_acctbal": "double"})

_MIDNIGHT = datetime.combine(RUN_DATE, time(), timezone.utc)
_TIMESTAMPS = [
    _MIDNIGHT + timedelta(days=days, hours=hours, microseconds=micros)
    for days in (-2, -1, 0)
    for hours in (0, 1, 9)
    for micros in (-1, 0, 1, 999_999, 1_500_000)
]
_DAYS = [RUN_DATE - timedelta(n) for n in [0] * 12 + list(range(-1, 45))]
_AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "0.01", "-0.01", "25.50", "9999999999999999.99")),
]
_CURRENCIES = ["USD", "USD", "USD", "EUR", "usd", "USD ", "", None]
_FLAGS = ["Y", "Y", "N", "N", "N", "y", ""]
_GRADES = [
    "Green",
    "Green",
    "Amber",
    "Red",
    "Red",
    "Red",
    "RED",
    "amber",
    " Red",
    "Blue",
]
_COUNTS = [0, 0, 1, 2]
_IDS = [f"R{n}" for n in range(150)]
_SKEWED_IDS = (
    _IDS + _IDS[:12] * 15 + ["R0"] * 100 + ["shared"] * 20 + ["twice", "retired"]
)
_TABLES = [f"t{n}" for n in [*range(14), *[0, 1, 2] * 6]] + [
    "T0",
    " t1",
    "t2\t",
    "größe",
]
_NAMES = {
    "data_source": ["core", "core", "core", "cards", None],
    "data_schema": ["a", "a", "a", "b", "b", "a\N{NO-BREAK SPACE}", None],
    "data_table": _TABLES,
}
_REFRESH_NAMES = {"dataset_id": _NAMES["data_schema"], "table_name": [*_TABLES, None]}
_COLUMNS = ["x", "y", "", " x", None, None]

_VALID_SQL = [
    "SELECT count(*) FROM postings",
    "SELECT count(*) FROM postings WHERE amount IS NULL;",
    "-- a note; with a semicolon\nselect COUNT(*) from postings where amount = 0 -- another",
    "SELECT count(*) FROM postings WHERE channel = 'TELEX'",
    "SELECT count(*) FROM postings WHERE business_date = :run_date",
    "SELECT count(*) FROM postings WHERE business_date = :run_date OR currency = 'EUR'",
    "SELECT count(*) FROM accounts WHERE holder_email LIKE '%;%'",
    "SELECT count(*) FROM branches",
    "SELECT -count(*) / 8 FROM accounts",
    "WITH kinds AS (SELECT count(*) AS n FROM postings GROUP BY channel) SELECT min(n) FROM kinds",
    "SELECT count(*) AS n, currency FROM ledger_entries GROUP BY currency ORDER BY n",
]
_INVALID_SQL = [
    None,
    "",
    "SELECT count(*) FROM postings WHERE CAST(currency AS INT) > 0",
    "SELECT count(*) FROM postings WHERE no_such_column = 1",
    "SELECT count(*) FROM postings WHERE amount = 0) OR (amount = 1",
    "SELECT max(amount) FROM postings WHERE channel = 'TELEX'",
    "SELECT amount FROM postings WHERE channel = 'TELEX'",
    "SELECT max(currency) FROM postings",
    "SELECT 1; SELECT 2",
    "DROP VIEW postings",
]
_SQL = _VALID_SQL * 5 + _INVALID_SQL

_RULE_POOLS = {
    **{column: [*names, None] for column, names in _NAMES.items()},
    "rule_id": ["shared", "shared", "shared", " shared", "twice", None],
    "status": ["Active"] * 8 + [" Active\n", "active", "Retired", None],
    "data_column": _COLUMNS,
    "cde_flag": ["Y", "Y ", "N", "y", None],
    "asset_id": ["A1", "A2", "\tA2", None],
    "rule_description": [
        " two  words\N{EM SPACE}",
        "\x1fkept\N{ZERO WIDTH SPACE}",
        " \r\n",
        None,
    ],
    "dq_dimension": ["Completeness", "completeness", "Validity", "GÜTE", None],
    "rule_behavior": ["Standard"] * 4
    + ["Variance", "Variance ", "P2P", "standard", None],
    "threshold_type": [
        "count",
        "COUNT",
        " Count",
        "Percent",
        "Percent",
        "ratio",
        "",
        None,
    ],
    "amber_threshold": ["5"] * 14
    + ["0", "+7", "-3", " 020 ", "60", "2.5", "", "9" * 20, None],
    "red_threshold": ["50"] * 14
    + ["5", "20", "300", "1e3", "\N{ARABIC-INDIC DIGIT NINE}", None],
    "cde_id": ["C1", "C2", " C2", "C3", None],
    "process_days": [1, 2, 3, 3, 4, 7, 0, -1, 2**40, None],
    "numerator_sql": _SQL,
    "denominator_sql": _SQL + [None] * 3,
}

# Row count and per-column value pools for each table. Columns without a pool default to null.
_TABLE_SPECS = {
    monitored.POSTINGS: (
        400,
        {
            "posting_id": [*range(250), *[0] * 80],
            "account_id": [*range(70), *[1] * 30, None, None],
            "business_date": [
                *_DAYS,
                None,
                RUN_DATE - timedelta(90),
                RUN_DATE - timedelta(400),
            ],
            "posted_at": _TIMESTAMPS,
            "loaded_at": _TIMESTAMPS[::4],
            "amount": _AMOUNTS,
            "currency": _CURRENCIES,
            "channel": ["CARD", "CARD", "WEB", "web", "", None],
            "memo": ["fee", "", "  ", "\t", "zwei\nZeilen ü", "long " * 500, None],
        },
    ),
    monitored.LEDGER_ENTRIES: (
        200,
        {
            "posting_id": [*range(300), *[0] * 60, *[None] * 20],
            "account_id": [1, 2, 99, None],
            "business_date": [*_DAYS[10:16], None, RUN_DATE + timedelta(9)],
            "booked_at": _TIMESTAMPS,
            "amount": _AMOUNTS,
            "currency": _CURRENCIES,
        },
    ),
    monitored.ACCOUNTS: (
        70,
        {
            "account_id": range(60),
            "parent_account_id": [*range(64), *[None] * 25],
            "branch_id": [0, 1, 2, 9, None],
            "holder_email": [
                f"{prefix}{n}@x.example" for prefix in ("u", " U") for n in range(30)
            ]
            + [" ", None] * 20,
            "tax_ref": [f"TX{n}" for n in range(50)]
            + ["u1@x.example", "Ü", "ü", ""]
            + [None] * 50,
            "product_code": ["LOAN", "CARD", None],
            "currency": _CURRENCIES,
            "opening_balance": _AMOUNTS,
            "closing_balance": _AMOUNTS,
        },
    ),
    monitored.BRANCHES: (6, {"region_code": ["N", "n", " ", None]}),
    schemas.RULES: (len(_IDS) + 24, _RULE_POOLS),
    schemas.REFRESH_METADATA: (
        90,
        {**_REFRESH_NAMES, "refreshed_today_flag": [*"YYYYNy", None]},
    ),
    schemas.TABLE_EXECUTIONS: (
        80,
        {
            "data_schema": _NAMES["data_schema"],
            "data_table": [*_TABLES, None],
            "table_processed_today": [*_FLAGS, None],
        },
    ),
    schemas.REFRESH_EVENTS: (
        200,
        {
            **_REFRESH_NAMES,
            "refreshed_at": _TIMESTAMPS,
            "received_at": _TIMESTAMPS,
        },
    ),
    schemas.RULE_RESULTS: (
        1500,
        {
            "rule_id": _SKEWED_IDS,
            "rule_level": ["Table", "Table", "Data Element", "Data Element", "table"],
            "execution_id": ["00123e45", "00000007", "ffffffff"],
            "snapshot_date": _DAYS,
            "cde_flag": ["Y", "", None],
            "is_latest_snapshot_flag": _FLAGS,
            "execution_start": _TIMESTAMPS,
            "execution_end": _TIMESTAMPS,
            "execution_duration_seconds": [0.0, 0.125, 3.5, 60.25],
            "numerator_result": [
                0.0,
                1.0,
                23.0,
                -20.0,
                60.0,
                61.0,
                62.0,
                63.0,
                64.5,
                400.0,
                9000.0,
            ],
            "denominator_result": [None, None, 0.0, 160.0, 4000.0, -8.0],
            "rule_result": [None, 0.0, 0.57, 0.62, -1.5, 4.99, 5.0, 10.0, 50.0],
            "threshold_type": ["Count", None],
            "amber_threshold": [5, 5, 10, 0],
            "red_threshold": [10, 10, 5, 0],
            "result_rag": _GRADES,
        },
    ),
    schemas.EXECUTION_STATUS: (
        1200,
        {
            "execution_id": ["00123e45", "00000007", "ffffffff"],
            "rule_id": [*_SKEWED_IDS, *[None] * 8],
            "snapshot_date": _DAYS,
            "is_latest_snapshot_flag": _FLAGS,
            "is_successful": _FLAGS,
            "error_message": [
                None,
                "",
                "rule 12 of 7",
                "rule 3 of 45\nat 9",
                "\nlate",
                "a\r\nb ٣",
            ],
        },
    ),
    schemas.ELEMENT_HEALTH: (
        700,
        {
            **_NAMES,
            "snapshot_date": _DAYS,
            "pde_id": ["A1", None],
            "data_column": _COLUMNS,
            "green_rules": [*_COUNTS, None],
            **dict.fromkeys(("amber_rules", "red_rules", "total_rules"), _COUNTS),
            "is_latest_snapshot": _FLAGS,
            "data_element_rag": [*_GRADES, None],
        },
    ),
    schemas.TABLE_HEALTH: (
        700,
        {
            **_NAMES,
            "snapshot_date": _DAYS,
            **dict.fromkeys(
                ("data_element_table_health", "table_load_health"),
                [*_GRADES, None, None],
            ),
            **{
                f"tl_{kind}_rules": [*_COUNTS, None]
                for kind in ("green", "amber", "red", "total")
            },
            "is_latest_snapshot": _FLAGS,
            "overall_table_health": _GRADES + ["Green"] * 6,
        },
    ),
    ORDERS: (
        30,
        {
            "o_totalprice": [1.0, 450000.0, 450000.01, None],
            "o_orderdate": [*_TIMESTAMPS, None],
        },
    ),
    LINEITEM: (
        60,
        {
            "l_orderkey": [*range(40), *[3] * 20],
            "l_discount": [0.0, 0.08, 0.09, None],
            "l_shipdate": [*_TIMESTAMPS, None, None],
        },
    ),
    CUSTOMER: (20, {"c_acctbal": [-1.0, 0.0, 5.0, None]}),
    SUPPLIER: (20, {"s_acctbal": [-1.0, 0.0, 5.0, None]}),
}

_SEQUENTIAL_ID_COLUMNS = {
    monitored.LEDGER_ENTRIES: "entry_id",
    monitored.BRANCHES: "branch_id",
    schemas.REFRESH_EVENTS: "event_id",
    ORDERS: "o_orderkey",
}
_TABLES_WITHOUT_DUPLICATES = (monitored.LEDGER_ENTRIES, monitored.BRANCHES, ORDERS)


def generate_messy_rows(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    tables = {
        table: [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(size)
        ]
        for table, (size, pools) in _TABLE_SPECS.items()
    }
    for rule, rule_id in zip(tables[schemas.RULES], _IDS):
        rule["rule_id"] = rule_id + rng.choice(["", "", " "])
    for rule in tables[schemas.RULES][:8]:
        rule.update(rule_behavior="Variance", status="Active")
        rule.update(amber_threshold="5", red_threshold="50")
    for posting in rng.sample(tables[monitored.POSTINGS], 150):
        entry = {
            c: value
            for c, value in posting.items()
            if c in monitored.LEDGER_ENTRIES.types
        }
        tables[monitored.LEDGER_ENTRIES].append(
            {**entry, "booked_at": rng.choice(_TIMESTAMPS)}
        )
    for table, column in _SEQUENTIAL_ID_COLUMNS.items():
        for row_id, row in enumerate(tables[table]):
            row[column] = row_id
    # Results that share a rule ID, execution ID and start time are always exact duplicates.
    results_by_key = {
        (row["rule_id"], row["execution_id"], row["execution_start"]): row
        for row in tables[schemas.RULE_RESULTS]
    }
    tables[schemas.RULE_RESULTS] = list(results_by_key.values())
    for table, rows in tables.items():
        if table not in _TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
    return tables


def write_messy_tables(folder: Path, seed: int) -> None:
    """Write each generated table as two Parquet files."""
    for table, rows in generate_messy_rows(seed).items():
        append_rows(folder, table, rows[::2])
        append_rows(folder, table, rows[1::2])


def write_empty_tables(folder: Path) -> None:
    for table in _TABLE_SPECS:
        append_rows(folder, table, [])
