"""Small test corpora. All texts, names, numbers and insults in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.scratch import create_small_df

SYLLABLES = {
    "en": "th er ing on wh ly ed sh ble".split(),
    "nl": "th er ing ij oe aa sch ge lijk".split(),
    "es": "ción os ñ rr ue ado mente ci la".split(),
    "pt": "ção os nh rr ão ado mente ci lh".split(),
    "xx": "ка ли мо ру ст не".split(),
}

# Names that collide with intermediate or output columns (including case variants), or that need quoting.
CONFLICTING_COLUMNS = [
    "Row",
    "_row",
    "score",
    "words",
    "terms",
    "count",
    "fingerprint",
    "spans",
    "length",
    "toxic",
    "a.b",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic lowercase text in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Ünï CÖDE 😀 é ΟΔΟΣ İ\x1c\x00 it's ^ <|endoftext|> 漢字"),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (5, generate_text(6, 30)),
    (None, generate_text(7, 30)),
    (-7, generate_text(8, 20_000)),
    (2**62, "x" * 5000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    df = create_small_df(spark, list(rows), "doc_id long, text string").coalesce(2)
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_table(folder: Path, name: str, **columns: Sequence | pa.Array) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
