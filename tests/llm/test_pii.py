"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import re
from hashlib import sha256
from itertools import product
from math import log
from random import Random

import pytest

from amberline.llm import disclosure, pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_prose,
    read_stored_texts,
)


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(card_digits[::-1]))
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, **options):
    sanitised_df = pii.sanitise(make_documents(spark, texts), **options).drop(
        "text", "sanitised_text"
    )
    return [
        [span[:3] for span in spans]
        for spans in collect_column_by_id(sanitised_df, "spans")
    ]


def test_detected_entities_match_reference_patterns(spark):
    rng = Random(1)
    fragments = [
        *"+@.. -(0a_é😀\n",
        "1.",
        "25",
        "256.",
        "007.",
        "x@y.z",
        "4111 1111 ",
        "1111",
    ]
    fragments += ["4222222222222", "+1 555 010", "10.0.0.1"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000000001.2.3.99999999999999",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_DETECTORS)
    assert detect_spans(spark, texts, max_disclosure=1) == expected


def test_handles_long_character_runs_and_many_entities(spark):
    runs = ["7" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" + "-" * 200_000]
    long_domain = "a@b" + ".c" * 50_000
    many_emails = "é a@b.c " * 20_000
    *run_spans, [long_domain_span], email_spans = detect_spans(
        spark, [*runs, long_domain, many_emails]
    )
    assert run_spans == [[]] * len(runs)
    assert long_domain_span == ("email", 0, len(long_domain))
    assert email_spans == [
        ("email", i + 2, i + 7) for i in range(0, len(many_emails), 8)
    ]


def test_identifying_terms_are_generalised_or_removed(spark):
    filler = "and so on " * 10
    cases = {
        f"Ask Marlowix or Zyxxor at m@example.com, {filler}MARLOWIX.": (
            f"Ask mar* or [REMOVED] at [EMAIL], {filler}mar*."
        ),
        "😀 M@example.com is Marlowix, of Zyxxor": "😀 [EMAIL] is mar*, of [REMOVED]",
        f"Write to m@example.com {filler}": f"[REMOVED] t* [EMAIL] {filler}",
        "Once only: Quibble 10.0.0.1": "[REMOVED] [REMOVED]: [REMOVED] [IP]",
        "\ufeffBoth +4222222222222\ufeff": "\ufeff[REMOVED] [PHONE][CARD]\ufeff",
    }
    cases |= dict.fromkeys(
        f"Ask at the market and so on, or it is of {n}" for n in range(200)
    )
    duplicates = ["Copied Wendeline 10.0.0.2"] * 5
    sanitised_df = pii.sanitise(make_documents(spark, [*cases, *duplicates]))
    expected = [redacted or original for original, redacted in cases.items()]
    expected += ["[REMOVED] [REMOVED] [IP]"] * 5
    assert collect_column_by_id(sanitised_df, "sanitised_text") == expected


def test_name_unique_to_one_text_is_generalised_regardless_of_duplicates(spark):
    texts = [
        "Ask Marlowix m@example.com",
        *["Ask Marnubel 10.0.0.1"] * 3,
        *["Ask market"] * 60,
    ]
    actual = collect_column_by_id(
        pii.sanitise(make_documents(spark, texts)), "sanitised_text"
    )
    assert actual == ["Ask mar* [EMAIL]", *["Ask mar* [IP]"] * 3, *texts[4:]]


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate tables materialized by the disclosure analysis, keyed by name."""
    tables, materialize = {}, disclosure.materialize

    def materialize_spy(df, name):
        return tables.setdefault(name, materialize(df, name))

    monkeypatch.setattr(disclosure, "materialize", materialize_spy)
    return tables


@pytest.mark.parametrize("directories", [0, 12])
def test_identifying_terms_match_brute_force_pair_scoring(spark, stored, directories):
    rng = Random(3)
    words = ["".join(letters) for letters in product("bcdfgh", repeat=3)]
    addresses = [f"10.0.0.{n}" for n in range(60)]

    def sample_zipf(items, max_size):
        weights = [1 / rank for rank in range(1, len(items) + 1)]
        return set(rng.choices(items, weights, k=rng.randint(0, max_size)))

    docs = [(sample_zipf(words, 15), sample_zipf(addresses, 3)) for _ in range(200)]
    docs += docs[:20]
    people = [
        (f"x{word}", f"10.0.1.{n}") for n, word in enumerate(words[: 8 * directories])
    ]
    for size in [*range(5, 5 + 4 * directories, 4), *[1, 2] * len(people)]:
        names, sampled_addresses = zip(*rng.sample(people, size))
        listed_addresses = {
            address for address in sampled_addresses if rng.random() < 0.7
        }
        docs.append(({*names, *sample_zipf(words, 5)}, listed_addresses))

    def score_disclosure(word, address):
        cooccurs = [address in entities for terms, entities in docs if word in terms]
        information_content = log(
            len(docs) / sum(address in entities for _, entities in docs)
        )
        return (
            1 + log((sum(cooccurs) + 0.5) / (len(cooccurs) + 1)) / information_content
        )

    texts = [" , ".join(sorted(terms | entities)) for terms, entities in docs]
    actual = [
        {text[start:end] for kind, start, end in spans if kind == "term"}
        for text, spans in zip(texts, detect_spans(spark, texts))
    ]
    expected = [
        {t for t in terms if any(score_disclosure(t, e) > 0.9 for e in entities)}
        for terms, entities in docs
    ]
    assert any(expected)
    assert actual == expected
    assert stored["looked-up-pairs"].isEmpty() == (directories == 0)


def test_term_cooccurs_with_every_entity_in_document(spark):
    filler = "and so on " * 10
    cases = {
        f"Marlowix {filler}m@example.com": f"mar* {filler}[EMAIL]",
        f"m@example.com {filler}Marlowix": f"[EMAIL] {filler}mar*",
        "Marnubel, desk@example.com, +1 555 010 0199": "mar*, [EMAIL], [PHONE]",
        "Marnubel: desk@example.com, +1 555 010 0199": "mar*: [EMAIL], [PHONE]",
        "Marzipol marzipol@example.com": "mar* [EMAIL]",
    }
    cases |= {f"{n} marzipol@example.com": f"{n} [EMAIL]" for n in range(4)}
    for text in (f"{n} market {filler}" for n in range(99)):
        cases |= {text: text, f"{text}desk@example.com": f"{text}[EMAIL]"}
    sanitised_df = pii.sanitise(make_documents(spark, cases))
    assert collect_column_by_id(sanitised_df, "sanitised_text") == list(cases.values())


def test_redacts_all_contact_list_names_without_cartesian_product(spark, stored):
    names = ["".join(letters) for letters in product("bcdfghjklm", repeat=3)]
    contact_list = " ".join(f"{name} {i}@example.com" for i, name in enumerate(names))
    actual = detect_spans(
        spark, [contact_list, f"{contact_list} !", *["nothing"] * 200]
    )
    assert [sum(span[0] == "term" for span in spans) for spans in actual[:3]] == [
        1_000,
        1_000,
        0,
    ]
    assert stored["entity-term-pairs"].count() < 3 * len(names)


def test_pair_count_is_linear_when_contacts_recur_in_other_documents(spark, stored):
    names = ["".join(letters) for letters in product("bcdfghj", repeat=4)]
    entries = [f"{name} {i}@example.com" for i, name in enumerate(names)]
    actual = detect_spans(spark, [" ".join(entries), *entries, *entries])
    redacted_counts = [sum(span[0] == "term" for span in spans) for spans in actual]
    assert redacted_counts == [len(names), *[1] * 2 * len(names)]
    # No pairs are needed for the name next to the contact list's least frequent address.
    pairs_df = stored["entity-term-pairs"].union(stored["looked-up-pairs"])
    assert pairs_df.count() == 3 * (len(names) - 1)
    assert len(stored["entity-term-pairs"].inputFiles()) > 4


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The address occurs in 2 of 64 documents (5 bits), and in half of those containing the term.
    texts = ["Hint a@b.c", "a@b.c Hint", "Hint alone", "Hint again"]
    texts += [generate_prose(3, seed) for seed in range(60)]
    strict_spans, lenient_spans = (
        detect_spans(spark, texts, max_disclosure=threshold)
        for threshold in (0.79, 0.81)
    )
    assert strict_spans[0] == [("email", 5, 10), ("term", 0, 4)]
    assert lenient_spans[0] == [("email", 5, 10)]
    assert not any(strict_spans[2:])


def test_supports_custom_detectors(spark):
    detectors = [pii.Detector("diagnosis", r"(?i)\bdragon pox\b")]
    sanitised_df = pii.sanitise(
        make_documents(spark, ["Has Dragon Pox.", None]), detectors
    )
    assert collect_column_by_id(sanitised_df, "sanitised_text") == [
        "Has [DIAGNOSIS].",
        "",
    ]


def test_personal_data_query_lists_all_spans_and_none_for_clean_documents(
    spark, folder_of
):
    rows = sorted(queries.personal_data(spark, folder_of("sf0.01")).collect())
    for row, text in zip(rows, read_stored_texts(folder_of("sf0.01")), strict=True):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == k for span in spans) for k in REFERENCE_DETECTORS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.partition(",term")[0] == serialized_spans
