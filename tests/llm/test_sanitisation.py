"""All names, addresses and numbers in this module are synthetic test data."""

import math
import random
import re

import pytest

from claimsift.llm.identifiers import IDENTIFIER_TYPES, identifier_type_from_phrases
from claimsift.llm.sanitisation import (
    SanitisationPolicy,
    sanitise,
    with_sensitive_spans,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    sort_rows,
)
from tests.support import collect_by_id


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    luhn_checksum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_identifiers_match_reference_patterns_on_random_and_extreme_texts(spark):
    rng = random.Random(3)
    fragments = [
        *"@.+-_( 10a",
        "\N{GRINNING FACE}",
        "x@y.z",
        "4111 1111 1111 1111",
        "10.0.255.1",
        "256",
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "0000000000001.2.3.4 99999999999.1.1.1",
        "a@b.c " * 3000,
    ]
    annotated_df = with_sensitive_spans(
        create_documents_df(spark, [*enumerate(texts, 1000), *EDGE_CASE_DOCS])
    )
    rows = annotated_df.select("text", "spans").collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_DOCS)
    for text, spans in rows:
        assert [
            span[:3] for span in spans if span.kind != "term"
        ] == find_reference_pii_spans(text)
    assert_no_python_udfs(annotated_df)


def test_generalises_or_redacts_terms_that_disclose_an_entity(spark, as_if_huge):
    background_rows = [
        (doc_id, f"write to the clinic of stable town number{doc_id}")
        for doc_id in range(300)
    ]
    disclosing_rows = [
        (400, "write to Quixley of Stavrosk: Q@x.org"),
        (401, "q@X.org, the clinic of quixley, Stavrosk"),
    ]
    distant_or_isolated_rows = [
        (402, "q@x.org" + " the" * 30 + " Stavrosk"),
        (403, "Stavrosk alone"),
        (404, "Once 10.1.2.3"),
    ]
    sanitised_df = sanitise(
        create_documents_df(
            spark,
            background_rows
            + disclosing_rows
            + distant_or_isolated_rows
            + EDGE_CASE_DOCS,
        )
    )
    redacted_texts = {
        400: "write to [REDACTED] of sta*: [EMAIL]",
        401: "[EMAIL], the clinic of [REDACTED], sta*",
        402: "[EMAIL]" + " the" * 30 + " sta*",
        404: "Once [IP]",
    }
    expected = [
        *background_rows,
        *redacted_texts.items(),
        distant_or_isolated_rows[1],
        *EDGE_CASE_DOCS,
    ]
    assert sort_rows(sanitised_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_preserved(sanitised_df)


def test_redacts_name_in_heading_that_discloses_email_in_footer(spark):
    body = " the" * 500
    rows = [(doc_id, "the") for doc_id in range(50)] + [
        (doc_id, f"Quixley{body} q@x.org") for doc_id in (50, None)
    ]
    texts = collect_by_id(sanitise(create_documents_df(spark, rows)), "text", "doc_id")
    assert texts[50] == texts[None] == f"[REDACTED]{body} [EMAIL]"


def test_sensitive_terms_match_brute_force(spark):
    rng, policy, rows = random.Random(5), SanitisationPolicy(), []
    for doc_id in range(300):
        topic = int(rng.expovariate(0.08))
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(40)] + [
            f"topic{topic}"
        ]
        words += [f"{prefix}{topic}@x.org" for prefix in "ab"] * (
            rng.random() < 0.6
        ) + ["all@x.org"] * (doc_id % 3 == 0)
        rows += [(doc_id, " ".join(rng.sample(words, len(words))))] * (
            1 + (doc_id % 20 == 0)
        )
    entities_and_terms = [
        (set(re.findall(r"\S+@\S+", text)), set(re.findall(r"\w+", text)))
        for _, text in rows
    ]

    def discloses_entity(term, entity):
        prior = sum(entity in entities for entities, _ in entities_and_terms) / len(
            rows
        )
        cooccurrences = [
            entity in entities
            for entities, terms in entities_and_terms
            if term in terms
        ]
        pmi = math.log(sum(cooccurrences) / len(cooccurrences) / prior)
        return (
            sum(cooccurrences) >= policy.min_support
            and pmi >= -math.log(prior) / policy.strictness
        )

    expected = {
        (doc_id, match.start())
        for (doc_id, text), (entities, _) in zip(rows, entities_and_terms)
        for match in re.finditer(r"\S+", text)
        if match[0] not in entities
        and any(discloses_entity(match[0], entity) for entity in entities)
    }
    annotated_rows = with_sensitive_spans(
        create_documents_df(spark, rows), policy
    ).collect()
    assert len(expected) > 100
    assert {
        (row.doc_id, span.start)
        for row in annotated_rows
        for span in row.spans
        if span.kind == "term"
    } == expected


def test_handles_custom_entities_taxonomy_overlapping_identifiers_and_standalone_terms(
    spark,
):
    rows = [(doc_id, "some medicine") for doc_id in range(100)] + [
        (100, "pill"),
        (101, "a@10.0.0.1"),
    ]
    rows += [(102, "Zorbix for Blue Fever")] * 2 + [(103, "Only Zorbix")]
    taxonomy = {"zorbix": ["pill", "medicine"], "for": []}
    policy = SanitisationPolicy(
        (*IDENTIFIER_TYPES, identifier_type_from_phrases("illness", ["blue fever"])),
        taxonomy=taxonomy,
        everywhere=True,
    )
    texts = collect_by_id(
        sanitise(create_documents_df(spark, rows), policy), "text", "doc_id"
    )
    assert (texts[101], texts[102]) == ("[EMAIL][IP]", "medicine [REDACTED] [ILLNESS]")
    assert texts[103] == "Only medicine"


def test_redacts_every_name_in_long_contact_list(spark):
    contact_list = " ".join(f"name{i} box{i}@x.org" for i in range(4000))
    rows = [(doc_id, "plain") for doc_id in range(50)] + [
        (50, contact_list),
        (51, contact_list),
    ]
    assert collect_by_id(sanitise(create_documents_df(spark, rows)), "text", "doc_id")[
        51
    ] == " ".join(["[REDACTED] [EMAIL]"] * 4000)


def test_handles_empty_input_and_rejects_invalid_policy(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SanitisationPolicy(strictness=0.5)
