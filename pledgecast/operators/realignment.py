"""Realignment of rows whose values were shifted by incorrect CSV parsing.

A parser that does not handle doubled quotes splits a quoted description on its commas. The
fragments overflow into the next columns and shift all later values right. The description keeps its
opening quote, and the column that ends with the closing quote gives the size of the shift.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.schema import EXPORT_COLUMNS

_QUOTE = '"'
_SPLIT_COLUMN = "description"
_TRAILING_COLUMNS = EXPORT_COLUMNS[EXPORT_COLUMNS.index(_SPLIT_COLUMN) + 1 :]


def realign(raw: DataFrame, max_shift: int = 3) -> DataFrame:
    """Undo shifts of up to ``max_shift`` columns and record each row's shift in ``shifted_by``.

    Values shifted into a column missing from the table are unrecoverable and become null. Nothing
    is trimmed, cast or imputed, and rows without the opening and closing quotes are unchanged.
    """

    def get_trailing(index: int) -> Column:
        exists = (
            index < len(_TRAILING_COLUMNS) and _TRAILING_COLUMNS[index] in raw.columns
        )
        return F.col(_TRAILING_COLUMNS[index]) if exists else F.lit(None).cast("string")

    def rebuild_description(shift: int) -> Column:
        fragments = [
            F.coalesce(get_trailing(index), F.lit("")) for index in range(shift)
        ]
        quoted = F.concat_ws(",", _SPLIT_COLUMN, *fragments)
        unquoted = F.substring(quoted, 2, F.length(quoted) - 2)
        return F.replace(unquoted, F.lit(2 * _QUOTE), F.lit(_QUOTE))

    def select_by_shift(*values: Column) -> Column:
        return F.elt(F.col("shifted_by") + 1, *values)

    shifts = range(1, max_shift + 1)
    has_open_quote = F.col(_SPLIT_COLUMN).startswith(_QUOTE)
    shift_cases = [
        F.when(has_open_quote & get_trailing(shift - 1).endswith(_QUOTE), shift)
        for shift in shifts
    ]
    realigned = {
        name: select_by_shift(*[get_trailing(index + shift) for shift in (0, *shifts)])
        for index, name in enumerate(_TRAILING_COLUMNS)
        if name in raw.columns
    }
    return raw.withColumn("shifted_by", F.coalesce(*shift_cases, F.lit(0))).withColumns(
        {
            _SPLIT_COLUMN: select_by_shift(
                F.col(_SPLIT_COLUMN), *map(rebuild_description, shifts)
            ),
            **realigned,
        }
    )
