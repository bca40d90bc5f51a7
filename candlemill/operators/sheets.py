"""Conversion of the quote service's wide-format sheets into adjusted daily bars."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import stack_rows
from candlemill.functions.dates import HISTORY_START, as_date, in_load_range
from candlemill.functions.numeric import finite_or_null
from candlemill.operators.bars import conform_prices, add_load_timestamp
from candlemill.operators.changes import deduplicate_by_key
from candlemill.schemas import BAR_KEY, BAR_VALUES, SHEET_FIELDS, SHEET_SLOTS


def unpivot_prices(
    wide_df: DataFrame, tickers: Sequence[str], fields: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Unpivot ``<field>_<ticker>`` columns into one row per date and ticker, dropping all-null quotes."""
    ticker_cols = [
        {
            "ticker": F.lit(ticker),
            **{field: f"`{field}_{ticker.replace('`', '``')}`" for field in fields},
        }
        for ticker in tickers
    ]
    return wide_df.select("date", stack_rows(*ticker_cols)).dropna(
        how="all", subset=list(fields)
    )


def with_request_range(downloads_df: DataFrame) -> DataFrame:
    """Default a null ``start_date`` to ``HISTORY_START`` and a null ``end_date`` to the fetch date."""
    return downloads_df.withColumns(
        {
            "start_date": F.coalesce("start_date", as_date(HISTORY_START)),
            "end_date": F.coalesce("end_date", as_date(F.col("fetched_at"))),
        }
    )


def filter_requested_rows(sheets_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Join sheet rows to the download log and keep those within the requested date range."""
    joined_df = sheets_df.join(with_request_range(downloads_df), "download_id")
    return joined_df.filter(in_load_range(F.col("start_date"), F.col("end_date")))


def unpivot_sheets(sheets_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Unpivot requested sheet rows into one unadjusted quote per slot that has a ticker and a non-null value.

    Slot k corresponds to the k-th ticker of its download.
    """
    slot_cols = [
        {
            "slot": F.lit(slot),
            **{field: f"{field}_{slot}" for field in SHEET_FIELDS.names},
        }
        for slot in SHEET_SLOTS
    ]
    id_cols = ["download_id", "fetched_at", "date"]
    quotes_df = filter_requested_rows(sheets_df, downloads_df).select(
        *id_cols, "tickers", stack_rows(*slot_cols)
    )
    ticker = F.try_element_at("tickers", "slot").alias("ticker")
    return (
        quotes_df.select(*id_cols, "slot", ticker, *SHEET_FIELDS.names)
        .dropna(subset=["ticker"])
        .dropna(how="all", subset=SHEET_FIELDS.names)
    )


def adjust_prices(quotes_df: DataFrame, adj_close: str = "adj_close") -> DataFrame:
    """Scale open, high and low by the ratio of adjusted close to close, and replace close with the adjusted close."""
    adjustment_factor = F.try_divide(finite_or_null(adj_close), finite_or_null("close"))
    adjusted_cols = {
        price_col: finite_or_null(price_col) * adjustment_factor
        for price_col in ("open", "high", "low")
    }
    return quotes_df.withColumns(
        {**adjusted_cols, "close": finite_or_null(adj_close)}
    ).drop(adj_close)


def downloaded_bars(sheets_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return one adjusted bar per ticker and date, from the latest download with a non-null value for it."""
    quotes_df = adjust_prices(unpivot_sheets(sheets_df, downloads_df)).dropna(
        how="all", subset=BAR_VALUES
    )
    return conform_prices(
        deduplicate_by_key(
            quotes_df, BAR_KEY, ["fetched_at", "download_id", -F.col("slot")]
        )
    )


def bronze_prices(
    sheets_df: DataFrame, downloads_df: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Build the bronze table rows by adding the load timestamp to the downloaded bars."""
    return add_load_timestamp(downloaded_bars(sheets_df, downloads_df), loaded_at)
