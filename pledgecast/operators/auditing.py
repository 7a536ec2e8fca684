"""Data quality audits for values that lenient parsing and cleaning silently change or drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.codes import is_shifted
from pledgecast.functions.numbers import has_fraction, is_plain_number, lenient_integer
from pledgecast.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    derive_features,
    is_valid_label,
    repair_codes,
)
from pledgecast.operators.reshaping import aggregate_to_rows
from pledgecast.schema import INTEGER_COLUMNS, LABEL

_CAST_OUTCOMES = ("null", "exact", "cut", "overflow", "junk")

_FILL_MEASURES = {
    "goal_filled": "goal",
    "days_filled": "days_campaign",
    "hours_filled": "hours_prepa",
    "country_filled": "country2",
    "currency_filled": "currency2",
    "text_filled": "text",
}


def audit_integer_casts(
    raw_df: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS
) -> DataFrame:
    """Count integer cast outcomes per string column: null, exact, truncated, overflow, invalid."""
    outcomes_df = raw_df.select(
        *[_cast_outcome(F.col(name)).alias(name) for name in columns]
    )
    count_exprs = {
        name: {
            f"n_{kind}": F.expr(f"count_if(`{name}` = '{kind}')")
            for kind in _CAST_OUTCOMES
        }
        for name in columns
    }
    return aggregate_to_rows(outcomes_df, "column_name", count_exprs)


def _cast_outcome(text: Column) -> Column:
    return (
        F.when(F.isnull(text), "null")
        .when(~is_plain_number(text), "junk")
        .when(F.isnull(lenient_integer(text)), "overflow")
        .when(has_fraction(text), "cut")
        .otherwise("exact")
    )


def find_code_repairs(raw_df: DataFrame) -> DataFrame:
    """Return rows whose country or currency is repaired, with the original and repaired codes."""
    is_unchanged = F.equal_null("country", "country2") & F.equal_null(
        "currency", "currency2"
    )
    return repair_codes(raw_df).where(~is_unchanged)


def find_invalid_labels(raw_df: DataFrame) -> DataFrame:
    """Return raw rows dropped for an invalid label, with a ``reason`` and a ``shifted`` flag."""
    label = lenient_integer(F.col(LABEL))
    reason = (
        F.when(F.isnull(LABEL), "missing")
        .when(F.isnull(label), "unreadable")
        .otherwise("other_number")
    )
    return raw_df.where(~is_valid_label(label)).withColumns(
        {"reason": reason, "shifted": is_shifted(F.col("country"))}
    )


def cleaning_audit(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows read, dropped and retained, and the retained rows affected by each rule."""
    is_valid = is_valid_label(F.col(LABEL))
    measures = {
        "read": F.lit(True),
        "label_dropped": ~is_valid,
        "kept": is_valid,
        "country_repaired": is_valid & is_shifted(F.col("country")),
        "currency_rejected": is_valid & F.isnotnull("currency") & F.isnull("currency2"),
        **{
            measure: is_valid & F.isnull(name)
            for measure, name in _FILL_MEASURES.items()
        },
    }
    count_exprs = {
        name: {"n_rows": F.count_if(condition)} for name, condition in measures.items()
    }
    return aggregate_to_rows(derive_features(raw_df, rules), "measure", count_exprs)
