"""Validation of landed text lines of the form ``date,ticker,open,high,low,close,volume``."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import stack_rows
from candlemill.functions.dates import HISTORY_START, DateLike, in_load_range
from candlemill.operators.changes import deduplicate_by_key
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BARS,
    FILE_BARS,
    LINE_KEY,
    PRICES,
    QUOTE_LINES,
)

# Accepted input formats.
PADDING = " \r"
NULL_TOKENS = ["", "null", "NaN"]
HEADER_PATTERN = "(?i)date"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PRICE_PATTERN = r"-?[0-9]{1,18}(\.[0-9]+)?"
VOLUME_PATTERN = "[0-9]{1,18}"

ACCEPTED = "accepted"
OUT_OF_RANGE = "out_of_range"


def _text_column(field: str) -> Column:
    return F.col(f"{field}_text")


def _matches_pattern(field: str, pattern: str) -> Column:
    return _text_column(field).rlike(rf"\A{pattern}\z")


def _is_number_or_null(field: str, pattern: str) -> Column:
    return _text_column(field).isin(NULL_TOKENS) | _matches_pattern(field, pattern)


def _cast_field(field: str) -> Column:
    return F.when(
        ~_text_column(field).isin(NULL_TOKENS),
        _text_column(field).try_cast(BARS[field].dataType),
    )


def validate_lines(
    lines_df: DataFrame, start: DateLike = HISTORY_START, end: DateLike | None = None
) -> DataFrame:
    """Parse each line into typed bar columns and set ``outcome`` to the first of these that applies:

    'blank', 'header', 'field_count', 'bad_date', 'no_ticker', 'bad_price', 'bad_volume', 'out_of_range'
    (before ``start``, or on or after ``end``) or 'accepted'. Malformed input never raises an error.
    """
    fields = F.col("fields")
    text_cols = {
        f"{name}_text": F.btrim(F.get(fields, i), F.lit(PADDING))
        for i, name in enumerate(BARS.names)
    }
    typed_cols = {
        "date": F.when(
            _matches_pattern("date", DATE_PATTERN),
            _text_column("date").try_cast("date"),
        ),
        "ticker": _text_column("ticker"),
        **{name: _cast_field(name) for name in BAR_VALUES},
    }
    outcome = (
        F.when(
            F.isnull("line_text")
            | ((F.col("field_count") == 1) & (_text_column("date") == "")),
            "blank",
        )
        .when(_matches_pattern("date", HEADER_PATTERN), "header")
        .when(F.col("field_count") != len(BARS), "field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("ticker") == "", "no_ticker")
        .when(
            ~reduce(
                and_,
                [_is_number_or_null(price_col, PRICE_PATTERN) for price_col in PRICES],
            ),
            "bad_price",
        )
        .when(~_is_number_or_null("volume", VOLUME_PATTERN), "bad_volume")
        .when(~in_load_range(start, end), OUT_OF_RANGE)
        .otherwise(ACCEPTED)
    )
    # The generator blocks predicate pushdown of filters on the outcome, which would re-split the line for each check.
    split_df = lines_df.withColumn("fields", F.split("line_text", ","))
    parsed_df = split_df.select(
        "*", stack_rows({**text_cols, "field_count": F.size(fields)})
    ).withColumns(typed_cols)
    return parsed_df.select(*QUOTE_LINES.names, *BARS.names, outcome.alias("outcome"))


def accepted_bars(validated_df: DataFrame) -> DataFrame:
    """Deduplicate accepted bars by ticker and date, keeping the greatest file name, then the greatest line number."""
    accepted_df = validated_df.filter(F.col("outcome") == ACCEPTED).select(
        *FILE_BARS.names
    )
    return deduplicate_by_key(accepted_df, BAR_KEY, LINE_KEY)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the distinct lines that are not valid bars, with the rejection ``reason``."""
    rejected_df = validated_df.filter(~F.col("outcome").isin(ACCEPTED, OUT_OF_RANGE))
    return rejected_df.select(
        *QUOTE_LINES.names, F.col("outcome").alias("reason")
    ).distinct()


def landed_file_audit(validated_df: DataFrame) -> DataFrame:
    """Return the distinct line count and first line number per file and outcome."""
    return validated_df.groupBy("file_name", "outcome").agg(
        F.count_distinct("line_no").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
    )
