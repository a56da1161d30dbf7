"""Tests for PII detection against reference regexes, and for redaction of identifying terms.

All names, addresses and numbers here are fictitious.
"""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, repeat

from hourline.llm.personal_data import (
    DETECTORS,
    find_mentions,
    keyword_detector,
    replace_spans,
)
from hourline.llm.sanitising import (
    SanitiserConfig,
    prefix_generaliser,
    taxonomy_generaliser,
    sanitise,
)
from tests.llm.support import documents, generate_text, uses_python_workers

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_mentions(text):
    return [
        (match.start(), match.end(), match[0], kind)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def random_text(seed, length):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-",
        "0000000000255",
        "256",
        *"@._-+ 😀é\n17x",
    ]
    return "".join(random.Random(seed).choices(fragments, k=length))


def test_detection_and_masking_match_reference_regexes(spark):
    texts = [
        "",
        "a@b.c_d@e.f",
        "7" * 5000,
        random_text(0, 8000),
        *(random_text(n, 25) for n in range(400)),
    ]
    docs_df = documents(spark, enumerate(texts))
    mentions_df = docs_df.select(
        "doc_id", "text", find_mentions(col("text")).alias("mentions")
    )
    masked_col = replace_spans(
        col("text"), col("mentions"), lambda _, n: repeat(lit("*"), n)
    )
    kinds = set()
    for _, text, mentions, masked_text in mentions_df.withColumn(
        "hidden", masked_col
    ).collect():
        assert list(map(tuple, mentions)) == find_reference_mentions(text)
        masked_positions = {
            i for mention in mentions for i in range(mention.start, mention.end)
        }
        assert masked_text == "".join(
            "*" if i in masked_positions else char for i, char in enumerate(text)
        )
        kinds.update(mention.kind for mention in mentions)
    assert kinds == set(PATTERNS)


COMMON_PHRASE = "the visit in 10999 for medicine"
FILLER = generate_text(0, 80, 20)
ROWS = [
    *((n, f"{COMMON_PHRASE} {generate_text(n, 80, 20)}") for n in range(100, 200)),
    *((n, f"Ann@x.org the Qix visit in 10987 for insulin once{n}") for n in (1, 2, 3)),
    (4, f"ann@x.org {FILLER} 😀 Qix"),
    (5, "Qix without anyone"),
    *[(6, f"unique pay {CARD_NUMBER}")] * 3,
    (7, None),
    (None, "ask MARLA Veen, not marla veenstra"),
]


@pytest.fixture(scope="module")
def sanitised(spark):
    config = SanitiserConfig(
        detectors=(*DETECTORS, keyword_detector("name", ["Marla Veen"])),
        ladder=(
            taxonomy_generaliser({"insulin": "medicine"}),
            prefix_generaliser(4),
            prefix_generaliser(3),
        ),
    )
    result_df = sanitise(documents(spark, ROWS), config)
    assert not uses_python_workers(result_df)
    return result_df.collect()


def test_identifying_terms_use_first_safe_generalisation_or_are_redacted(sanitised):
    rows_by_id = {row.doc_id: row for row in sanitised}
    assert (
        rows_by_id[1].text == "[EMAIL] the [REMOVED] visit in 109* for medicine once1"
    )
    assert [tuple(span)[:3] for span in rows_by_id[1].spans[:2]] == [
        (0, 9, "email"),
        (14, 17, "term"),
    ]
    assert rows_by_id[4].text == f"[EMAIL] {FILLER} 😀 [REMOVED]"


def test_texts_without_entities_are_unchanged(sanitised):
    unchanged = {row.doc_id: row.text for row in sanitised if not row.spans}
    assert unchanged == dict(ROWS[:100]) | {5: "Qix without anyone", 7: ""}


def test_duplicates_do_not_inflate_cooccurrence_and_all_rows_are_returned(sanitised):
    assert [row.text for row in sanitised if row.doc_id == 6] == [
        "unique pay [CARD]"
    ] * 3
    (null_id_text,) = (row.text for row in sanitised if row.doc_id is None)
    assert null_id_text == "ask [NAME], not marla veenstra"
    assert len(sanitised) == len(ROWS)


def test_redacts_identifying_term_regardless_of_distance_from_entity(spark):
    body = generate_text(1, 400, 20)
    pii_rows = [(n, f"Vondrak {body} note{n} bo@y.org") for n in (1, 2, 2, 2, 2, 2)]
    actual = (
        sanitise(documents(spark, [*ROWS[:100], *pii_rows]))
        .filter("doc_id < 100")
        .collect()
    )
    expected = [(n, f"[REMOVED] {body} note{n} [EMAIL]") for n, _ in pii_rows]
    assert sorted(row[:2] for row in actual) == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
