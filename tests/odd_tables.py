"""A small edge-case dataset. All values, including the malformed ones, are synthetic."""

import random
from itertools import cycle

from pyspark.sql import SparkSession

from pledgecast.schema import LABEL, LEAKING_COLUMNS, RAW_COLUMNS
from tests.support import (
    SECONDS_PER_DAY,
    HEADER,
    LAUNCH_TIMESTAMP,
    make_csv_line,
    feed,
    make_line_table,
    make_raw_campaigns,
    make_snapshot,
    table,
)

_NUMBERS = [
    " 12 ",
    "12.7",
    "-12.7",
    "+7",
    ".5",
    ".",
    "",
    "1e3",
    "５",
    "-1",
    "0",
    str(2**31),
    "\t1",
]
_TIMES = [
    "0",
    "-86401",
    "2147483647",
    "-2147483648",
    "1600000000000",
    "2021-03-04",
    "1600001809",
]
_SHIFTED_CODES = [("False", "US"), ("False", "USD"), ("False", None)]
_CODES = [*_SHIFTED_CODES, ("false", "123"), ("", ""), (" US", "US ")]
_TEXTS = [
    "",
    "the of and",
    "Café I'll a_b 3D-print",
    "森 🚀",
    "a\tb c  d",
    "echo " * 3000,
    "ROW ",
]
_LABELS = ["1.0", " 1", "0.9", "17", "canceled", ""]
_WORDS = "album band comic dice film game novel opera print quilt".split()


def _build_campaign_overrides() -> list[dict]:
    """Build overrides for valid campaigns, each data quality issue, and duplicates of one row."""
    rng = random.Random(5)
    valid_rows = [
        {
            "creator_id": rng.choice([7, 7, 8, i]),
            "description": " ".join(rng.choices(_WORDS, k=rng.randrange(9))),
            "goal": str(rng.randrange(100, 9000)),
            "country": rng.choice(["US", "US", "GB", "DE"]),
            "launched_at": str(LAUNCH_TIMESTAMP + i * 9 * SECONDS_PER_DAY),
            LABEL: rng.choice("001"),
        }
        for i in range(110)
    ]
    dirty_rows = [
        *({"goal": text, "backers_count": text} for text in _NUMBERS),
        *({"launched_at": text} for text in _TIMES),
        *({"deadline": text, "created_at": text} for text in _TIMES),
        *({"country": country, "currency": currency} for country, currency in _CODES),
        *({"name": text, "description": text, "keywords": text} for text in _TEXTS),
        *({LABEL: text} for text in _LABELS),
        *({name: None} for name in ("creator_id", *RAW_COLUMNS)),
        {"project_id": 2, "description": "the same id with another text"},
    ]
    duplicates = [{**valid_rows[0], "project_id": 1}] * 80
    return [
        *valid_rows,
        *({LABEL: label} | row for row, label in zip(dirty_rows, cycle("01"))),
        *duplicates,
    ]


def write_edge_case_tables(spark: SparkSession, output_dir: str) -> None:
    """Write all the tables that the named queries read."""
    overrides = _build_campaign_overrides()
    live_overrides = [row for row in overrides[90:] if "project_id" not in row]
    live_overrides.append(
        {"country": "JP", "currency": "JPY", "description": "zither zither album"}
    )
    snapshots = [
        make_snapshot(i, i % 50 * 7, None if i % 11 == 0 else i // 3 * 5, i % 4)
        | {name: value for name, value in override.items() if name != "project_id"}
        for i, override in enumerate(overrides)
    ]
    csv_lines = [
        make_csv_line(description='"a, ""b"", c"'),
        make_csv_line(description='"one, two"', goal='""'),
        *make_csv_line(description='"first half\nsecond, half"').split("\n"),
        "",
        "\t",
        make_csv_line(name=r'"a\\b"'),
        "3,7,too short",
        make_csv_line() + ",extra,",
        make_csv_line(project_id="", goal=" 12 "),
        HEADER,
    ]
    text_lines = [
        "",
        "   ",
        " a  b ",
        "The the THE",
        "tab\there",
        "É é é",
        "a",
        "a",
        "end  ",
    ]
    tables = {
        "campaigns": make_raw_campaigns(spark, *overrides),
        "live_campaigns": make_raw_campaigns(spark, *live_overrides).drop(
            LABEL, *LEAKING_COLUMNS
        ),
        "campaign_feed": feed(spark, *snapshots, *snapshots[::3]),
        "campaign_csv_lines": make_line_table(
            spark,
            [HEADER, *csv_lines],
            [HEADER, make_csv_line(), make_csv_line()],
            [HEADER],
        ),
        "text_lines": make_line_table(
            spark, text_lines, [" ".join(_WORDS * 2), "one two three"], [""]
        ),
        "documents": table(
            spark,
            "doc_id bigint, text string, lang string",
            [
                (1, "Été été l'été", "fr"),
                (2, None, "fr"),
                (3, "x_1 ½ ٣", None),
                (4, "", ""),
            ],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
