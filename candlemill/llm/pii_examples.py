"""Synthetic training data for the PII tagger, for teams without annotated data of their own.

Texts are built from phrase templates, and every name, number and address in them is randomly generated.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.pii_mentions import CUES

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

# The PII type of each template field. Fields not listed here are cue words and non-PII look-alikes.
PII_TYPE_BY_FIELD = {
    "full_name": "name",
    "given_name": "name",
    "surname": "name",
    "shouted_name": "name",
    "number_first_address": "address",
    "number_last_address": "address",
    "street_first_address": "address",
    "local_phone": "phone",
    "national_phone": "phone",
    "world_phone": "phone",
    "account_number": "account",
    "secret": "credential",
    "email": "email",
    "accented_email": "email",
    "ip": "ip",
    "card": "card",
}

# Each entry pairs a template that makes a value's PII type clear with the fields that may recur without a cue.
INTRODUCTION_TEMPLATES = [
    ("{title} {surname}", ["surname", "shouted_name"]),
    ("{title} {full_name}", ["surname", "given_name", "full_name"]),
    ("{title} {shouted_name}", ["surname"]),
    ("{greeting} {given_name},", ["given_name"]),
    ("{greeting},\n{full_name}", ["given_name", "full_name"]),
    ("{greeting} {title} {surname},", ["surname"]),
    ("my {naming} is {full_name}", ["given_name", "surname"]),
    ("my {naming} is {given_name}", ["given_name"]),
    ("{naming}: {full_name}", ["surname", "shouted_name"]),
    ("{naming} {given_name}", ["given_name"]),
    ("{residence} at {number_first_address}", ["number_first_address"]),
    ("to {number_first_address}", []),
    ("{residence}: {number_last_address}", []),
    ("in {number_last_address}", []),
    ("{residence} en {street_first_address}", []),
    ("en {street_first_address}", []),
    ("{phone}: {local_phone}", ["local_phone"]),
    ("{phone} me at {local_phone}", ["local_phone"]),
    ("{phone}: {national_phone}", ["local_phone"]),
    ("{phone} me at {national_phone}", ["local_phone"]),
    ("{world_phone}", ["local_phone"]),
    ("{phone} {world_phone}", []),
    ("{account} {account_number}", ["account_number"]),
    ("{account} number is {account_number}", ["account_number"]),
    ("{login}={secret}", ["secret"]),
    ("{login}: {secret}", []),
    ("{login} is {secret}", ["secret"]),
    ("{email}", ["email"]),
    ("{residence}: {email}", []),
    ("{accented_email}", []),
    ("{ip}", ["ip"]),
    ("{residence} {ip}", []),
    ("{card}", []),
    ("{account} {card}", []),
]
NON_PII_TEMPLATES = [
    "{thing}",
    "{thing} {other_thing}",
    "{other_thing} {count}",
    "{count} {thing}",
    "{shout}",
    "{shout} {thing}",
    "{count}",
    "{count} {count} {count}",
    "{count},{count}",
    "{count} {serial}",
    "{serial}",
    "{any_cue} there",
    "{thing} {phone} there",
    "{thing} {account} there",
    "{thing} {naming} there",
    "{phone} {count} times",
    "{account} {thing}",
    "{phone} {other_thing}",
]


def _generate_field_values(rng: random.Random) -> dict[str, str]:
    """Generate a random value for every template field."""

    def random_word() -> str:
        return "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(4, 9))
        ).capitalize()

    def random_digits(count: int) -> str:
        return "".join(rng.choices(string.digits, k=count))

    cues = {
        cue: rng.choice([str.lower, str.capitalize])(rng.choice(words.split()))
        for cue, words in CUES.items()
    }
    given_name = random_word()
    surname = random_word()
    local_phone = f"{random_digits(3)}-{random_digits(4)}"
    street = cues["street"].capitalize()
    return cues | {
        "any_cue": rng.choice(list(cues.values())),
        "full_name": f"{given_name} {surname}",
        "given_name": given_name,
        "surname": surname,
        "shouted_name": surname.upper(),
        "number_first_address": f"{random_digits(2)} {random_word()} {street}",
        "number_last_address": f"{random_word()} {street} {random_digits(2)}",
        "street_first_address": f"{street} {random_word()} {random_digits(2)}",
        "local_phone": local_phone,
        "national_phone": f"{random_digits(3)} {local_phone}",
        "world_phone": f"+1 ({random_digits(3)}) {local_phone}",
        "account_number": rng.choice(
            [
                random_digits(10),
                f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
                f"XX{random_digits(18)}",
            ]
        ),
        "secret": f"{random_word().lower()}{random_digits(rng.choice([2, 12]))}",
        "email": f"{random_word().lower()}@example.org",
        "accented_email": f"{random_word().lower()}é@example.org",
        "ip": f"192.168.{rng.randint(0, 255)}.{rng.randint(0, 255)}",
        "card": rng.choice(["4111 1111 1111 1111", "4111111111111111"]),
        "thing": random_word(),
        "other_thing": random_word(),
        "shout": random_word().upper(),
        "count": random_digits(rng.randint(1, 4)),
        "serial": random_digits(rng.randint(7, 15)),
    }


def _generate_example(seed: int) -> dict:
    rng = random.Random(seed)
    values = _generate_field_values(rng)
    templates = rng.choices(NON_PII_TEMPLATES, k=8)
    for introduction, repeatable_fields in rng.sample(
        INTRODUCTION_TEMPLATES, rng.randint(0, 3)
    ):
        templates += [
            introduction,
            *(
                f"{{{field}}}"
                for field in repeatable_fields
                for _ in range(rng.randint(0, 2))
            ),
        ]
    rng.shuffle(templates)
    text, spans = "", []
    for literal, field, _, _ in string.Formatter().parse(" and then ".join(templates)):
        text += literal + values.get(field, "")
        if field in PII_TYPE_BY_FIELD:
            spans.append(
                {
                    "kind": PII_TYPE_BY_FIELD[field],
                    "start": len(text) - len(values[field]),
                    "end": len(text),
                }
            )
    return {"text": text, "spans": spans}


def generate_synthetic_examples(spark: SparkSession, count: int = 800) -> DataFrame:
    """Generate ``count`` texts annotated with their PII ``spans``. The output is deterministic."""
    schema = to_arrow_schema(StructType.fromDDL(ANNOTATED_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_generate_example(seed) for seed in batch["id"].to_pylist()], schema
            )

    return spark.range(count).mapInArrow(generate_batches, ANNOTATED_SCHEMA)
