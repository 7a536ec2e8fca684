"""Test column expressions on edge cases and against pure Python references."""

import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pledgecast.functions import codes, text, times, vectors
from pledgecast.functions.numbers import lenient_integer
from tests.support import column, settings, table, values

PARSEABLE_INTS = {
    "12": 12,
    " 12 ": 12,
    "12.7": 12,
    "-12.7": -12,
    "1000.0": 1000,
    "+7": 7,
    "007.": 7,
    ".5": 0,
    "-.": 0,
    "2147483647.9": 2**31 - 1,
    "-2147483648": -(2**31),
    "0" * 40 + "1": 1,
}
MALFORMED_NUMBERS = [
    "",
    " ",
    "-",
    "False",
    "1e3",
    "NaN",
    "2,500",
    "５",
    "1.2.3",
    "\t1",
    "1\n",
]
UNPARSEABLE_INTS = [None, *MALFORMED_NUMBERS, "2147483648"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_integer_truncates_decimals_and_returns_null_for_invalid_input(
    spark, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        text_df = column(spark, "text string", [*PARSEABLE_INTS, *UNPARSEABLE_INTS])
        numbers = values(text_df, lenient_integer(F.col("text")))
    assert numbers == [*PARSEABLE_INTS.values(), *[None] * len(UNPARSEABLE_INTS)]


def test_lenient_integer_matches_python_reference_on_random_text(spark):
    def parse_int(candidate: str) -> int | None:
        match = re.fullmatch(r" *([+-]?)(?=[0-9.])([0-9]*)(\.[0-9]*)? *", candidate)
        number = int(f"{match[1]}0{match[2]}") if match else None
        return number if match and -(2**31) <= number < 2**31 else None

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0122459999 .+-e", k=rng.randrange(13)))
        for _ in range(5000)
    ]
    numbers = values(
        column(spark, "text string", texts), lenient_integer(F.col("text"))
    )
    assert numbers == [parse_int(candidate) for candidate in texts]


def test_lenient_integer_supports_bigint_and_handles_long_malformed_input(spark):
    text_df = column(
        spark, "text string", ["3000000000.5", "9" * 20, "9" * 200_000 + "x"]
    )
    assert values(text_df, lenient_integer(F.col("text"), "bigint")) == [
        3_000_000_000,
        None,
        None,
    ]


def test_days_between_uses_given_time_zone(spark):
    intervals_df = table(
        spark, "start int, end int", [(1420068600, 1420072200), (0, -1), (None, 0)]
    )
    start, end = F.col("start"), F.col("end")
    assert values(intervals_df, times.days_between(start, end)) == [1, -1, None]
    assert values(intervals_df, times.days_between(start, end, "Europe/Paris")) == [
        0,
        0,
        None,
    ]


def test_local_time_applies_dst_of_given_time_zone_only(spark):
    # Sample every half hour for a year to cover DST transitions in the target and session time zones.
    epochs = [*range(1_609_459_200, 1_640_995_200, 1_800), -(2**31), 2**31 - 1]
    time_zone = "America/New_York"
    formatted_time = times.local_time_text(F.col("epoch"), time_zone)
    assert values(column(spark, "epoch int", epochs), formatted_time) == [
        f"{datetime.fromtimestamp(epoch, ZoneInfo(time_zone)):%Y-%m-%d %H:%M:%S}"
        for epoch in epochs
    ]


def test_hours_between_rounds_half_away_from_zero_without_overflow(spark):
    intervals = [(0, seconds) for seconds in range(-4000, 4000)] + [
        (-(2**31), 2**31 - 1)
    ]
    hours = values(
        table(spark, "start int, end int", intervals),
        times.hours_between(F.col("start"), F.col("end")),
    )
    precision = Decimal("0.001")
    assert hours == [
        float((Decimal(end - start) / 3600).quantize(precision, ROUND_HALF_UP))
        for start, end in intervals
    ]
    assert "-0.0" not in map(str, hours)


def test_utc_dates_ignore_session_time_zone(spark):
    timestamps_df = column(
        spark, "at timestamp", [datetime(2024, 1, 31, 23, 59, tzinfo=UTC), None]
    )
    assert values(timestamps_df, times.utc_date(F.col("at"))) == [
        date(2024, 1, 31),
        None,
    ]
    epochs_df = column(spark, "epoch int", [-1, 0])
    assert values(epochs_df, times.utc_month(F.col("epoch"))) == [
        date(1969, 12, 1),
        date(1970, 1, 1),
    ]


def test_repairs_country_and_currency_codes_from_raw_values(spark):
    cases = {
        ("False", "US"): ("US", None),
        ("False", "USD"): ("USD", "USD"),
        ("false", "123"): ("false", "123"),
        ("GB", "🚀🚀🚀"): ("GB", "🚀🚀🚀"),
        (None, None): (None, None),
    }
    country = F.col("country")
    currency = F.col("currency")
    repaired_cols = [
        codes.repaired_country(country, currency),
        codes.repaired_currency(currency),
    ]
    raw_df = table(spark, "country string, currency string", cases)
    assert values(raw_df, F.struct(*repaired_cols)) == list(cases.values())


def test_join_texts_returns_null_if_any_input_is_null(spark):
    parts_df = table(spark, "a string, b string", [("x", "y"), ("", ""), ("x", None)])
    assert values(parts_df, text.join_texts(["a", "b"])) == ["x y", " ", None]


def test_split_words_variants_differ_only_in_trailing_empty_words(spark):
    lines_df = column(spark, "line string", ["a  b ", "", "  ", " é\t"])
    line = F.col("line")
    all_words = values(lines_df, text.split_words(line))
    assert all_words == [["a", "", "b", ""], [""], [""] * 3, ["", "é\t"]]
    assert values(lines_df, text.split_words_trimmed(line)) == [
        ["a", "", "b"],
        [""],
        [],
        ["", "é\t"],
    ]
    assert values(lines_df, text.count_trailing_empty_words(line)) == [1, 0, 3, 0]


def test_term_rules_tokenize_and_filter_text(spark):
    text_df = column(spark, "text string", ["Café I'll don't a_b 3D-print!", None])
    tokens = ["caf", "i", "ll", "don", "t", "a_b", "3d", "print"]
    assert values(text_df, text.ENGLISH_TERMS.tokens("text")) == [tokens, []]
    assert values(text_df, text.ENGLISH_TERMS.terms("text"))[0] == [
        "caf",
        "ll",
        "a_b",
        "3d",
        "print",
    ]
    assert values(text_df, text.MULTILINGUAL_TERMS.terms("text"))[0] == [
        "café",
        *tokens[1:],
    ]
    custom_rule = text.TermRule(stop_words=("PRINT",), min_length=3)
    assert values(text_df, custom_rule.terms("text"))[0] == ["caf", "don", "a_b"]


def test_stop_words_match_spark_defaults_excluding_contractions(spark):
    spark_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    assert list(text.ENGLISH_STOP_WORDS) == sorted(
        word for word in spark_stop_words if "'" not in word
    )


def test_vector_functions_support_sparse_and_dense_vectors(spark):
    sparse = Vectors.sparse(3, {2: 5.0})
    dense = Vectors.dense([0.0, 4.0])
    vectors_df = spark.createDataFrame([(sparse,), (dense,)], ["v"])
    assert values(vectors_df, vectors.vector_size("v")) == [3, 2]
    assert values(vectors_df, vectors.vector_entries("v")) == [
        [(2, 5.0)],
        [(0, 0.0), (1, 4.0)],
    ]
