"""Builders for small test tables. All posts, names and malformed payloads are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdtone import Weighting
from crowdtone.operators.scoring import Scorer
from crowdtone.schemas import TABLE_SCHEMAS

NOW = 1706659200
WEIGHTING = Weighting(as_of=NOW)

NAMES = {
    "Altura": "ORG",
    "ALTURA": "ORG",
    "Altura Motors": "ORG",
    "Altura Motors, Ltd.": "ORG",
    "Altura One": "PRODUCT",
    "Motors & Sons": "ORG",
    "Galena": "ORG",
    "Galena+": "ORG",
    "(Kestrel)": "ORG",
    "Børéal": "ORG",
    "Dunmore": "GPE",
}
LEXICON = {
    "surges": "positive",
    "café": "positive",
    "plunges": "negative",
    "flat": "other",
}
ALIASES = {
    "altura": "Altura Inc.",
    "altura motors": "Altura Inc.",
    "børéal": "Børéal SA",
}


def at(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame; `schema` is DDL or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def land(folder: Path, table_name: str, rows: list) -> None:
    """Write the rows to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_list_scorer(spark: SparkSession) -> Scorer:
    names_df = make_df(spark, "entity_names", list(NAMES.items()))
    return Scorer.from_lists(
        names_df, make_df(spark, "tone_lexicon", list(LEXICON.items())), WEIGHTING
    )


def poll(
    fetch_id: int, post_id: str | None, title: str | None = None, **overrides
) -> dict:
    """Build a `feed_polls` row for a post with weight 1 at `NOW`."""
    row = {"fetched_at": at(NOW + fetch_id), "community": "Traders", "created_utc": NOW}
    return {**row, "fetch_id": fetch_id, "id": post_id, "title": title, **overrides}


def message(
    offset: int, payload: dict | bytes | None, partition: int = 0, **overrides
) -> dict:
    """Build a `post_messages` row. A dict payload becomes a JSON post with weight 1 at `NOW`."""
    if isinstance(payload, dict):
        payload = json.dumps({"created_utc": NOW, **payload}).encode()
    row = {"topic": "investing", "sent_at": at(NOW + offset), "payload": payload}
    return {**row, "offset_no": offset, "partition_no": partition, **overrides}


def aggregate(
    offset: int, producer_id: str | None, batch_id: int | None, totals: dict | bytes
) -> dict:
    """Build an `aggregate_messages` row.

    `totals` is a raw payload or a dict mapping entities to (mentions, negative, neutral, positive).
    """
    if isinstance(totals, dict):
        sentiments = ("negative", "neutral", "positive")
        entries = {
            entity: {
                "Comment numbers": count,
                "Sentiment counts": dict(zip(sentiments, sums)),
            }
            for entity, (count, *sums) in totals.items()
        }
        totals = json.dumps(entries).encode()
    row = {"offset_no": offset, "sent_at": at(NOW + offset), "payload": totals}
    return {**row, "producer_id": producer_id, "batch_id": batch_id}


def tagged(
    post_no: int, org_names: list[str], tone: str | None = "Neutral", **overrides
) -> dict:
    """Build a `tagged_posts` row for a post with weight 1 at `NOW`."""
    spans = [{"text": name, "label": "ORG"} for name in org_names]
    row = {
        "tagged_at": at(NOW),
        "title": "about " + " ".join(org_names),
        "created_utc": NOW,
    }
    return {**row, "post_no": post_no, "entities": spans, "tone": tone, **overrides}


def make_edge_case_tables() -> dict[str, list]:
    """Generate all input tables with nulls, duplicates, extreme values and hot keys."""
    rng = random.Random(7)
    choice = rng.choice
    tokens = [
        *NAMES,
        *LEXICON,
        "SURGES",
        "EARNINGS",
        "𝐀",
        "🚀",
        "_",
        "xAltura",
        '"',
        "\\",
        "\n",
    ]

    def random_text() -> str | None:
        words = [
            choice(tokens) + choice([" ", " ", " ", "", ","])
            for _ in range(rng.randrange(9))
        ]
        return (
            choice([None, "", "\u2003\x1f"]) if rng.random() < 0.2 else "".join(words)
        )

    def random_count() -> int | None:
        return choice([None, 0, -500, -1000, 2**31 - 1, *rng.choices(range(600), k=9)])

    def random_epoch() -> float:
        return NOW - rng.randrange(-86400, 16 * 86400) + choice([0, 0, 0.25])

    def random_created_utc() -> float | None:
        edge_cases = [
            None,
            0,
            -5,
            math.nan,
            math.inf,
            -math.inf,
            4e9,
            1e300,
            NOW,
            NOW - 604800,
        ]
        return choice(edge_cases) if rng.random() < 0.2 else random_epoch()

    def random_post_id() -> str | None:
        regular_id = f"p{rng.randrange(150)}"
        return choice(
            ["hot", choice([None, "", "P1", " p1", regular_id, regular_id]), regular_id]
        )

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=20) + [rows[len(rows) // 2]] * 30
        rng.shuffle(rows)
        return rows

    communities = [None, "", "QuillmarkTraders", "quillmarktraders", "Other", " other"]
    polls = [
        poll(
            3 * i - 100,
            random_post_id(),
            random_text(),
            selftext=random_text(),
            fetched_at=at(choice([NOW, NOW + 3600, random_epoch()])),
            community=choice(communities),
            score=random_count(),
            num_comments=random_count(),
            created_utc=random_created_utc(),
        )
        for i in range(300)
    ]
    long_post = poll(
        0, "long", selftext="word " * 511 + "surges plunges plunges Galena"
    )
    polls.append({**long_post, "fetch_id": 2**62})

    malformed_payloads = [
        None,
        b"",
        b"ping",
        b"null",
        b"[1]",
        b'{"id": "p1"',
        b'{"id": "p1"} x',
        b"\xff{}",
    ]
    messages = [
        message(
            i,
            (
                choice(malformed_payloads)
                if rng.random() < 0.1
                else {
                    "id": choice(
                        [random_post_id(), random_post_id(), random_post_id(), 17]
                    ),
                    "title": random_text(),
                    "selftext": random_text(),
                    "score": choice(
                        [random_count(), random_count(), "17", 2**31, True]
                    ),
                    "comms_num": choice(
                        [random_count(), random_count(), 2.5, {"n": 1}]
                    ),
                    "created_utc": choice(
                        [
                            random_epoch(),
                            random_epoch(),
                            random_epoch(),
                            None,
                            0,
                            str(NOW),
                        ]
                    ),
                }
            ),
            partition=choice([0, 0, 1, 1, 2]),
            topic=choice(["investing"] * 9 + ["Investing"]),
            sent_at=at(choice([NOW, random_epoch(), random_epoch()])),
        )
        for i in range(300)
    ]

    mixed_type_ones = [1, "1"]
    entities = [
        "Altura",
        "ALTURA",
        "Børéal",
        'a "b"\\',
        "line\r\nbreak",
        "🚀",
        "",
        "x.y",
    ]
    aggregates = [
        aggregate(
            i,
            choice([None, "a", "b", "c"]),
            choice([None, 0, 1, 2, 4095, 4096, 20000]),
            (
                choice(malformed_payloads)
                if rng.random() < 0.1
                else {
                    name: (
                        choice([3, 8, 40, 2.0, "9"]),
                        rng.random(),
                        choice([None, 0, 2]),
                        choice(mixed_type_ones),
                    )
                    for name in rng.sample(entities, 3)
                }
            ),
        )
        for i in range(150)
    ]
    edge_case_totals = {
        "cancels": (10, -1, 0, 1),
        "zero": (10, 0, 0, 0),
        "edge": (10, 1, 15, 4),
    }
    aggregates.append(
        aggregate(500, "a", 0, {**edge_case_totals, "tiny": (10, -1e-9, 0.00005, 1e17)})
    )

    raw_numbers = [
        None,
        "",
        " 42 ",
        "+7",
        "-3",
        "3.0",
        "1,204",
        "99999999999",
        "4\n",
        "٣",
        "12",
        "250",
    ]
    raw_timestamps = [
        None,
        "",
        "2024-01-25 11:24:12",
        "2023-11-31 10:15:00",
        "2024-01-25",
        "1706000000.5",
    ]
    archive_rows = [
        (
            seq,
            random_text(),
            choice(raw_numbers),
            random_post_id(),
            None,
            choice(raw_numbers),
            random_text(),
            choice([*raw_timestamps, "1e9"]),
        )
        for seq in rng.sample(range(-50, 900), 300)
    ]

    name_variants = [
        *NAMES,
        "Altura Motor",
        "Altura Motorz",
        "altura motorzs",
        " Galena\xa0",
        "",
        None,
    ]
    logits = [
        None,
        [],
        [1, 1, 1],
        [0, 2, 2],
        [900, 901, 899],
        [1, None, 2],
        [math.nan, 0, 0],
    ]
    posts = [
        tagged(
            5 * i - 40,
            [],
            choice(
                ["Negative", "neutral", "POSITIVE"] * 4 + [None, " positive", "LABEL_1"]
            ),
            tagged_at=at(NOW - choice([0, 1, 86400, 86401, 9 * 86400, 40 * 86400])),
            title=random_text(),
            selftext=random_text(),
            score=random_count(),
            comms_num=random_count(),
            created_utc=random_created_utc(),
            logits=choice([choice(logits), [rng.gauss(0, 3) for _ in range(3)]]),
            entities=(
                None
                if rng.random() < 0.05
                else [
                    choice(
                        [None]
                        + [{"text": name, "label": choice(["ORG"] * 8 + ["org", None])}]
                        * 15
                    )
                    for name in rng.choices(
                        ["Altura"] * 8 + name_variants, k=rng.randrange(6)
                    )
                ]
            ),
        )
        for i in range(400)
    ]
    posts += [tagged(5000 + i, ["Galena"], "Positive", title="Moon") for i in range(12)]
    invalid_prices = [None, 0, -1, math.nan, math.inf]
    prices = [
        (
            3 * i,
            choice(
                ["Altura Inc.", "Altura Inc.", "Børéal SA", "altura inc.", "Unnamed"]
            ),
            date(2023, 12, 28) + timedelta(rng.randrange(55)),
            choice(invalid_prices) if rng.random() < 0.2 else rng.uniform(20, 45),
        )
        for i in range(400)
    ]
    return {
        "daily_prices": prices,
        "feed_polls": add_duplicates(polls),
        "post_messages": add_duplicates(messages),
        "aggregate_messages": add_duplicates(aggregates),
        "archive_posts": archive_rows,
        "ingested_ids": add_duplicates([(f"p{i}", at(NOW)) for i in range(0, 300, 7)]),
        "tagged_posts": posts,
        "entity_names": [*NAMES.items(), ("", "ORG")],
        "company_aliases": list(ALIASES.items()),
        "tone_lexicon": [*LEXICON.items(), ("", "positive")],
    }
