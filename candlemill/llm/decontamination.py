"""Detect benchmark items in documents, even with changed numbers, names or units, using only DataFrame functions.

Each text is normalised to a *template*: its lowercased tokens, with a typed placeholder in each *slot* that holds a
number, name or unit. Sliding windows of the templates are joined by hash, and matches at the same relative offset form
an *alignment*. An alignment counts if its substitutions are consistent: each value in the item maps to one value in
the document, and distinct names remain distinct.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    FUNCTION_WORDS,
    null_to_empty,
    row_key,
    materialize,
    materialize_keys,
    unique_column_name,
)

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,/:][0-9]++)*+|[$€£¥%°]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers commonly spelled out in benchmark questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, currency, percentage and temperature.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards
    mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons ml liter liters litre
    litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees celsius fahrenheit
""".split()

# Broadcast thresholds for template hashes and document keys. Larger sets use a shuffle join.
MAX_BROADCAST_TEMPLATES = 4_000_000
MAX_BROADCAST_DOCUMENTS = 500_000


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a document to a benchmark item."""

    # Window size in tokens. A shorter item is a single window, and items under ``min_words`` tokens are ignored.
    window: int = 8
    # Minimum non-slot tokens a window needs before its slot values may differ from the item's.
    min_words: int = 4
    # A document matches an item if the matched windows cover at least this number or fraction of the item's tokens.
    min_tokens: int = 12
    min_share: float = 0.5


def template(tokens: Column, mask_names: Column) -> Column:
    """Lowercase tokens and mask slots with placeholders. A name is any capitalised word except a function word."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        is_name = (
            (token != lowered)
            & mask_names
            & ~lowered.isin(*FUNCTION_WORDS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            F.when(token.between("0", ":") | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(lowered)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def _extract_windows(
    texts: DataFrame, key: str, widths: Column, mask_names: Column
) -> DataFrame:
    """Return sliding windows of each width, with ``start``, ``template_hash``, ``template`` and token ``values``."""
    tokens = F.regexp_extract_all(null_to_empty("text"), F.lit(TOKEN_PATTERN), 0)
    tokenized = texts.select(
        key, tokens.alias("tokens"), mask_names.alias("with_names")
    )
    templated = tokenized.select(
        key, "tokens", template(F.col("tokens"), F.col("with_names")).alias("template")
    )
    with_widths = templated.withColumn("size", F.size("template")).withColumn(
        "width", F.explode(widths)
    )
    starts = F.when(
        F.col("size") >= F.col("width"), F.expr("sequence(1, size - width + 1)")
    )
    return with_widths.withColumn("start", F.explode(starts)).selectExpr(
        key,
        "size",
        "start",
        "xxhash64(slice(template, start, width)) AS template_hash",
        "slice(template, start, width) AS template",
        "slice(tokens, start, width) AS values",
    )


def _extract_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each distinct item's windows, with and without name masking, since a copy may have been lowercased."""
    items = benchmark.groupBy("text").agg(
        F.struct(F.min("item_id").alias("id"), F.xxhash64("text")).alias("item")
    )
    variants = items.withColumn(
        "variant", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    width = F.when(
        F.col("size") >= rule.min_words, F.array(F.least("size", F.lit(rule.window)))
    )
    windows = _extract_windows(variants, "item", width, F.col("variant")).distinct()
    return windows.withColumnsRenamed(
        {name: f"item_{name}" for name in ("size", "start", "template", "values")}
    )


def _match_windows(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join document windows to benchmark item windows that have the same template.

    A first pass over the corpus computes only hashes. Full windows are built only for documents with a hash match.
    """
    item_windows = materialize(_extract_item_windows(benchmark, rule), "item-windows")
    widths = F.lit(
        sorted(item_windows.agg(F.collect_set(F.size("item_template"))).first()[0])
    ).cast("array<int>")
    item_hashes = materialize_keys(
        item_windows.select("template_hash"), MAX_BROADCAST_TEMPLATES
    )

    def find_hash_matches(texts: DataFrame) -> DataFrame:
        return _extract_windows(texts, "row", widths, F.lit(True)).join(
            item_hashes, "template_hash", "left_semi"
        )

    texts = documents.select(row_key().alias("row"), "text")
    candidates = texts.join(
        materialize_keys(
            find_hash_matches(texts).select("row"), MAX_BROADCAST_DOCUMENTS
        ),
        "row",
        "left_semi",
    )
    return (
        find_hash_matches(candidates.distinct())
        .join(item_windows, "template_hash")
        .filter("template = item_template")
    )


def _compute_alignments(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the item positions ``covered`` by each alignment. Inconsistent ones count only unchanged windows."""
    slots_sql = f"""filter(
        transform(template, (kind, i) -> struct(kind, lower(item_values[i]) AS old, lower(values[i]) AS new)),
        slot -> slot.kind IN ('{NUMBER}', '{NAME}', '{UNIT}'))"""
    windows = matches.withColumns(
        {
            "slots": F.expr(slots_sql),
            "places": F.expr("sequence(item_start, item_start + size(template) - 1)"),
        }
    ).withColumn(
        "unchanged", F.forall("slots", lambda slot: slot["old"] == slot["new"])
    )
    valid_windows = windows.filter(
        F.col("unchanged") | (F.size("template") - F.size("slots") >= rule.min_words)
    )
    aligned = valid_windows.groupBy(
        "row", "item", "item_size", F.col("start") - F.col("item_start")
    ).agg(
        _union_arrays("slots").alias("slots"),
        _union_arrays("places").alias("places"),
        _union_arrays(F.when(F.col("unchanged"), F.col("places"))).alias(
            "unchanged_places"
        ),
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter("slots", lambda slot: slot["kind"] == NAME)
    consistent = all_distinct(F.col("slots.old")) & all_distinct(name_slots["new"])
    changed = F.exists("slots", lambda slot: slot["old"] != slot["new"])
    covered = F.when(consistent, F.col("places")).otherwise(F.col("unchanged_places"))
    return aligned.select(
        "row",
        "item",
        "item_size",
        covered.alias("covered"),
        (consistent & changed).alias("changed"),
    )


def _union_arrays(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each group here is bounded by one item's length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _find_leaked_items(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per matching pair of document key (``row``) and benchmark item."""
    alignments = _compute_alignments(_match_windows(documents, benchmark, rule), rule)
    pairs = alignments.groupBy("row", "item", "item_size").agg(
        F.size(_union_arrays("covered")).alias("matched_tokens"),
        F.bool_or("changed").alias("reparameterised"),
    )
    coverage = pairs.withColumns(
        {
            "item_id": F.col("item.id"),
            "item_share": F.expr("matched_tokens / item_size"),
        }
    )
    return coverage.filter(
        (F.col("matched_tokens") >= rule.min_tokens)
        | (F.col("item_share") >= rule.min_share)
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and number of matched benchmark items (``n_items``).

    ``benchmark`` needs ``item_id`` and ``text`` columns. The output's ``item_id``, ``matched_tokens`` and
    ``reparameterised`` describe the match with the highest ``item_share``; ties go to the longer match, then to the
    higher id. For a clean document, these columns hold a null id, zeros and false.

    The full text is searched, ignoring punctuation and whitespace. Null and empty texts on either side never match,
    and an empty benchmark leaves all documents clean. Items are deduplicated by text, keeping the smallest id. Each
    document row produces one output row, including duplicates and rows with a null id.
    """
    best_match = F.max(
        F.struct("item_share", "matched_tokens", "item_id", "reparameterised")
    ).alias("best")
    leaks = (
        _find_leaked_items(documents, benchmark, rule)
        .groupBy("row")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        documents.select(row_key().alias("row"), "doc_id")
        .join(leaks, "row", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.item_share, 0) AS item_share",
            "coalesce(best.matched_tokens, 0) AS matched_tokens",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that ``find_contamination`` would flag, keeping all columns, null texts and clean duplicates."""
    key = unique_column_name(documents, "row")
    contaminated_keys = _find_leaked_items(documents, benchmark, rule).select(
        F.col("row").alias(key)
    )
    keyed = documents.withColumn(key, row_key())
    return keyed.join(
        materialize_keys(contaminated_keys, MAX_BROADCAST_DOCUMENTS), key, "left_anti"
    ).drop(key)
