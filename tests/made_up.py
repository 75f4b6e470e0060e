"""Generate synthetic data folders for tests. No row describes a real person, payment or account."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import (
    CATALOG_SCHEMA,
    ENTITY_TABLES,
    LEDGER,
    LISTING_SCHEMA,
    SYNCED_TABLES,
    STRING,
)

_EXTRA_COLUMNS = {"charges": ["customer_id", "description"], "customers": []}
SCHEMAS: dict[str, StructType] = {
    **{spec.name: spec.schema for spec in (*SYNCED_TABLES, LEDGER)},
    **{
        f"export_{spec.name}": spec.extended(
            **dict.fromkeys(_EXTRA_COLUMNS.get(spec.name, ["description"]), STRING),
            folder_name=STRING,
            mode_name=STRING,
            file_name=STRING,
        ).schema
        for spec in ENTITY_TABLES
    },
    "bucket_objects": LISTING_SCHEMA,
    "catalog_tables": CATALOG_SCHEMA,
}

# IDs whose sort order, trimming or case folding differs between systems.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "it's",
    "x,y",
]

# Sample values for a JSON column, most of them intentionally invalid.
CREDIT_JSON_SAMPLES = [
    None,
    "",
    "{}",
    " { } ",
    "[]",
    "null",
    "7",
    '{"usd": 12}',
    '{"usd":-0,"USD":3," usd":-4}',
    '{"a":1,"a":2}',
    '{"a":"x","a":2}',
    '{"a":2,"a":"x"}',
    '{"a":1,"\\u0061":5}',
    '{"":1}',
    '{"a\\"b":1,"c:d,e":2}',
    '{"a":1.0}',
    '{"a":1e2}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":"1"}',
    '{"a":true}',
    '{"a":null}',
    '{"a":{"b":1}}',
    '{"a":[1]}',
    '{"a":1,}',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
    '{"a":9223372036854775807}',
    '{"a":9223372036854775808}',
    '{"a":-9223372036854775808}',
    '{"a\tb":1}',
    '\n{"a"\t:\r1 }\n',
    '{"usd": 12',
    '{"\\ud83d\\ude00":1}',
    '{"a":"\\"b\\":7","a":1}',
    '{"usd":[1],"usd":5}',
    '{"usd":{"a":1},"usd":5}',
    '{"a":[[],{"b":[1,{"c":"]}"}]}],"[1]":2,"a":3}',
    '{"a":[1,],"a":5}',
    '{"a":{"b"},"a":5}',
    '{"a":[1}],"a":5}',
    "{[]:1}",
    '{"a":[][],"a":5}',
    '[{"a":1}]',
]

TYPE_NAMES = [
    None,
    "",
    "string",
    "STRING",
    "bigint",
    "timestamp",
    " boolean",
    "decimal(10,2)",
    "array<string>",
    "array<>",
    "array<a,b>",
    "map<string,decimal(10,2)>",
    "map<string>",
    "struct<>",
    "struct<a>",
    "struct<a:>",
    "struct<a:int,>",
    "struct<a:b:c, d:array<map<int,struct<e:int>>>>",
    "struct<kind:string",
    "array<int>>",
    "array<int>x<y>",
    "ARRAY<int>",
    "array<struct<a>>",
    "struct<a:decimal(1,2>,b:int>",
]


def write_data_folder(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all twelve tables as Parquet, leaving omitted ones empty. Rows are tuples or dicts (missing columns are null)."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            r if isinstance(r, Mapping) else dict(zip(schema.names, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, near matches and a hot key holding a third of the rows."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    # Maps each complete snapshot folder to its success marker's arrival time, in hours since 2024-01-29 00:00.
    COMPLETE = {
        "2024012900": 1,
        "2024012906": 7,
        "2024012912": 20,
        "2024012918": 19,
        "2024012977": 22,
        "2024013006": 31,
        "2024013012": 37,
    }
    OTHERS = ["2024012818", "2024013018", "2024020100", "20240131", "archive 50%", ""]
    FILES = [
        "a.parquet",
        "b c%+é.parquet",
        "_hidden.parquet",
        "[x]*:y.parquet",
        "sub/deep.parquet",
        "draft.tmp",
    ]
    SIZES = {
        "charges": 700,
        "invoice_line_items": 600,
        "prices": 40,
        "products": 24,
        "customers": 90,
    }

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {"catalog_tables": self.catalog(), "loaded_snapshots": self.ledger()}
        for table, size in self.SIZES.items():
            rows_by_id = {key: self.row(table, key) for key in self.ids(table, size)}
            tables[f"export_{table}"] = self.exports(table, dict(rows_by_id))
            if table != "customers":
                tables[table] = self.random.sample(
                    list(rows_by_id.values()), size * 9 // 10
                )
        return tables | {"bucket_objects": self.listing()}

    def pick(self, *options):
        return self.random.choice(options)

    def ids(self, table: str, size: int) -> list[str]:
        return EDGE_CASE_IDS + [
            f"{table[:3]}_{i}" for i in range(size - len(EDGE_CASE_IDS))
        ]

    def link(self, table: str, size: int, hot: int = 0) -> str | None:
        """Return a foreign key: the hot key, null, or a random ID that may not exist in the referenced table."""
        sample = self.random.random()
        return (
            f"{table[:3]}_{hot}"
            if sample < 0.33
            else None if sample < 0.4 else self.pick(*self.ids(table, size + 3))
        )

    def time(self) -> datetime | None:
        """Return a random timestamp or null, covering midnights, ties and the North American daylight saving gap."""
        timestamp = datetime(2022, 11, 1) + timedelta(
            microseconds=self.random.randrange(456 * 86_400 * 10**6)
        )
        dst_gap_time = datetime(
            2023, 3, 12, 2, self.pick(0, 14, 15, 30), 0, self.pick(0, 500_000)
        )
        midnight = datetime(timestamp.year, timestamp.month, timestamp.day)
        return self.pick(
            None,
            dst_gap_time,
            dst_gap_time,
            midnight,
            datetime(2024, 1, 29, 6),
            *[timestamp] * 8,
        )

    def row(self, table: str, key: str | None) -> dict:
        return {"id": key, "description": self.pick(None, "extra", "other")} | getattr(
            self, table
        )()

    def charges(self) -> dict:
        return {
            "status": self.pick(
                *["succeeded"] * 8, *["failed"] * 7, "pending", "Succeeded", "", None
            ),
            "invoice_id": self.link("invoices", 110, hot=self.pick(0, *[1] * 12)),
            "created": self.time(),
            "currency": self.pick("usd", "usd", "usd", "cad", "cad", "USD", "", None),
            "amount": self.pick(
                None,
                0,
                -7,
                500,
                500,
                2**53 + 1,
                *self.random.sample(range(-900, 90_000), 7),
            ),
            "customer_id": self.link("customers", 90),
        }

    def invoice_line_items(self) -> dict:
        price_id = self.pick(
            self.link("prices", 40),
            self.link("prices", 40),
            f"pri_{self.random.randrange(1, 4)}",
        )
        return {"invoice_id": self.link("invoices", 100), "price_id": price_id}

    def prices(self) -> dict:
        return {
            "product_id": self.pick(
                self.link("products", 24), *self.ids("products", 24)[::4]
            )
        }

    def products(self) -> dict:
        return {
            "name": self.pick(
                None, "", " padded ", 'a "b", c', "naïve \U0001f600", "x" * 40_000
            )
        }

    def customers(self) -> dict:
        # Contact details are synthetic. A small pool of values recurs in different formats, linking customers transitively.
        email = f"p{self.random.randrange(70)}@example.test"
        phone = 5550100 + self.random.randrange(70)
        return {
            "email": self.pick(
                None,
                "",
                "nobody",
                "É@example.test",
                "é@example.test",
                email,
                f" {email.upper()} ",
            ),
            "phone": self.pick(
                None,
                "555010",
                "５５５０１００",
                str(phone),
                f"({phone // 10000}) {phone % 10000:04d}",
            ),
            "balance": self.pick(None, 0, -250, 90, 2**53 + 1),
            "created": self.time(),
            "batch_timestamp": self.time(),
            "currency": self.pick(None, "usd", "cad"),
            "address_country": self.pick(None, "", "CA", "ca"),
            "shipping_address_country": self.pick(None, "US"),
            "name": self.pick(None, "", "  ", "\t", "\U0001f600\U0001f600\U0001f600"),
            "deleted": self.pick(None, True, False),
            "delinquent": self.pick(None, True, False),
            "discount_coupon_id": self.pick(None, "", "spring", "spring"),
            "discount_start": self.time(),
            "discount_end": self.pick(None, self.time(), self.time()),
            "invoice_credit_balance": self.pick(*CREDIT_JSON_SAMPLES),
        }

    def exports(self, table: str, rows_by_id: dict[str, dict]) -> list[dict]:
        export_rows = []
        partitions = [
            (folder, "livemode") for folder in [*self.COMPLETE, *self.OTHERS]
        ] + [("2024013012", "testmode")]
        for folder, mode in partitions:
            for key in self.random.sample(list(rows_by_id), len(rows_by_id) // 8):
                rows_by_id[key] = self.row(table, key)
            batch = self.random.sample(
                list(rows_by_id.values()),
                len(rows_by_id) * self.pick(80, 90, 92) // 100,
            )
            fault = self.pick(
                None, None, None, None, None, "missing", "bad keys", "bad keys"
            )
            if fault == "missing":
                continue
            if fault == "bad keys":
                batch += [batch[0]] * (len(batch) // 2) + batch[1:4]
                batch += [self.row(table, row["id"]) for row in batch[3:7]] + [
                    self.row(table, None)
                ] * 2
            partition_values = {"folder_name": folder, "mode_name": mode}
            export_rows += [
                row | partition_values | {"file_name": self.pick(*self.FILES)}
                for row in batch
            ]
        return export_rows

    def listing(self) -> list[dict]:
        start = datetime(2024, 1, 29)
        mtimes = {
            f"{f}/livemode/coreapi_SUCCESS": start + timedelta(hours=h)
            for f, h in self.COMPLETE.items()
        }
        keys = [
            f"{folder}/livemode/{table}/{file}"
            for folder in [*self.COMPLETE, *self.OTHERS]
            for table in [*self.SIZES, "refunds"]
            for file in self.random.sample([*self.FILES, "rowless.parquet", ".crc"], 5)
        ]
        keys += [
            "2024013018/testmode/coreapi_SUCCESS",
            "2024013018/livemode/coreapi_success",
            "2024013023",
            "2024013018/livemode/coreapi_SUCCESS\n",
            "2024013018/livemode/charges/coreapi_SUCCESS",
            "2024012700/",
            "20240131/livemode/coreapi_SUCCESS",
            "２０２４０１３１００/livemode/coreapi_SUCCESS",
            "2024012818/x",
            "2024012818/x/y",
            "2024012818/../2024013012/keep",
            "2024012818//gap",
            "2024012818/" + "é" * 128,
            "backup/2024013100/livemode/coreapi_SUCCESS",
            "_top",
            "a/b/c/d/e/f/g/h.gz",
        ]
        mtimes |= {
            key: start + timedelta(minutes=self.random.randrange(2500)) for key in keys
        }
        sizes = (0, 1, -3, 1_048_575, 1_048_576)
        return [
            {"object_key": k, "size_bytes": self.pick(*sizes), "last_modified": t}
            for k, t in mtimes.items()
        ]

    def ledger(self) -> list[dict]:
        folder_names = [
            "manual_fix",
            "2023023012",
            "2023010124",
            "0000010100",
            "0001010103",
            "1969123118",
            "2021123123",
        ]
        folder_names += [
            "2023031202",
            "2023031206",
            "2023031207",
            "2024012900",
            "2024012906\n",
            "99999999999",
        ]
        return [
            {"folder_name": name, "loaded_at": self.time()} for name in folder_names
        ]

    def catalog(self) -> list[dict]:
        column_names = [
            None,
            "",
            "id",
            "ID",
            "amount",
            "name",
            " name",
            "created",
            "É",
            "é",
            "a,b",
        ]
        comments = [
            None,
            "",
            " ",
            "\t\r\n",
            " padded ",
            'say "hi"',
            "a,b",
            "one\ntwo",
            "cr\rlf\r\n",
            "\\",
            "#",
            "ü",
        ]

        def generate_columns() -> list | None:
            random_cols = [
                {
                    "name": self.pick(*column_names),
                    "type": self.pick(*TYPE_NAMES),
                    "comment": self.pick(*comments),
                }
                for _ in range(self.pick(0, 3, 12, 30))
            ]
            key_cols = [
                {"name": "id", "type": "string", "comment": self.pick(None, "", "key")}
            ]
            return self.pick(
                None,
                random_cols,
                random_cols + [None],
                key_cols + random_cols,
                key_cols + random_cols,
            )

        tables = [
            f"{prefix}{name}"
            for prefix in ("", "acct_", "acct", "#")
            for name in self.SIZES
        ]
        return [
            {
                "table_name": table,
                "database_name": database,
                "columns": generate_columns(),
                "partition_keys": generate_columns(),
            }
            for database in ("billing_live", "billing_test", "Billing_Live")
            for table in self.random.sample([*tables, "Charges", *EDGE_CASE_IDS], 26)
        ]
