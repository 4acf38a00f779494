"""Tests for redacting PII and the terms that could re-identify it. All names and numbers are synthetic."""

import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.llm import disclosure, queries
from shiftledger.llm.identifiers import find_identifiers
from shiftledger.llm.sanitising import (
    RedactionPolicy,
    compute_corpus_disclosures,
    sanitise,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = "".join(
        str(digit << i % 2) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


_TEXT_FRAGMENTS = [
    *"a@.-+ (_é0",
    "a@b.c",
    "1.2",
    ".255",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+36 1 2345",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_pii_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 400_000} @ {'7' * 400_000} 1.2.3.{'0' * 9000}4"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def make_reidentification_corpus():
    """Return a corpus in which three documents mention the same person.

    'beekeeper' appears only in those three, and 'Elmford' in those three and one other.
    """
    email_variants = [
        "ann@example.invalid",
        "ANN@example.invalid",
        "Ann@Example.invalid",
    ]
    rows = [
        (i, f"the beekeeper {email} of Elmford wrote{i}")
        for i, email in enumerate(email_variants)
    ]
    rows += [(3, "the road to Elmford"), (4, "the lone caller +36 1 234 5678")]
    return rows + [(i, f"the end of {prose(i, 10)}") for i in range(5, 60)]


def test_disclosure_equals_pmi_divided_by_information_content(spark):
    docs_df = create_documents_df(spark, make_reidentification_corpus())
    disclosures_df = compute_corpus_disclosures(
        docs_df, RedactionPolicy(generalise_from=-math.inf)
    )[0].by_entity_and_term()
    expected = {
        term: math.log((3 / 60) / (3 / 60 * doc_freq / 60)) / -math.log(3 / 60)
        for term, doc_freq in {
            "beekeeper": 3,
            "elmford": 4,
            "of": 58,
            "the": 60,
        }.items()
    }
    assert dict(disclosures_df.select("term", "disclosure").collect()) == pytest.approx(
        expected, abs=1e-9
    )


def test_disclosing_terms_are_removed_or_generalised(either_plan):
    rows = make_reidentification_corpus()
    policy = RedactionPolicy(broader={"elmford": "beekeeper", "beekeeper": "somewhere"})
    result = {
        row.doc_id: row
        for row in sanitise(create_documents_df(either_plan, rows), policy).collect()
    }
    assert result[0].text == "the  [email] of somewhere wrote0"
    assert result[0].spans == [
        ("email", 14, 33),
        ("generalised", 37, 44),
        ("removed", 4, 13),
    ]
    assert result[4].text == "the lone caller [phone]"
    assert all(
        (result[i].text, result[i].spans) == (text, [])
        for i, text in [rows[3], *rows[5:]]
    )


def test_redacts_disclosing_terms_at_any_distance_from_identifier(either_plan):
    filler = "the end " * 40
    distant_term_rows = [(60, f"ann@example.invalid {filler}beekeeper")]
    distant_term_rows += [
        (None, f"{occupation} {filler}bob@example.invalid")
        for occupation in ("falconer", "Falconer")
    ]
    result_df = sanitise(
        create_documents_df(
            either_plan, make_reidentification_corpus() + distant_term_rows
        )
    )
    assert to_multiset(result_df.filter("doc_id IS NULL OR doc_id = 60"), "text") == {
        (f"[email] {filler}",): 1,
        (f" {filler}[email]",): 2,
    }


def test_duplicate_documents_do_not_change_spans(either_plan):
    rows = make_reidentification_corpus()
    duplicates = [rows[0], rows[4], *((100 + i, rows[i % 5][1]) for i in range(200))]
    before_df, after_df = (
        sanitise(create_documents_df(either_plan, corpus))
        for corpus in (rows, rows + duplicates)
    )
    assert {repr(row[1:]) for row in after_df.collect()} == {
        repr(row[1:]) for row in before_df.collect()
    }


def test_falls_back_to_safe_corpus_prefix_when_policy_has_no_broader_term(spark):
    rows = make_reidentification_corpus() + [
        (100 + i, f"an elmwood table{i}") for i in range(9)
    ]
    (first_doc,) = (
        sanitise(create_documents_df(spark, rows)).filter("doc_id = 0").collect()
    )
    assert first_doc.text == "the  [email] of elm* wrote0"


def test_large_contact_lists_do_not_cause_pair_explosion(spark):
    lines = [f"name{i} person{i}@example.invalid" for i in range(20_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(lines[1:])),
        *((i, prose(i)) for i in range(3, 30)),
    ]
    docs_df = create_documents_df(spark, rows)
    assert compute_corpus_disclosures(docs_df, RedactionPolicy())[0].pairs.count() == 2
    (first_doc,) = sanitise(docs_df).filter("doc_id = 1").collect()
    assert first_doc.text == "name0" + "\n".join([" [email]"] * len(lines))


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark, monkeypatch):
    monkeypatch.setattr(disclosure, "TILE_CLASSES", 1)
    emails = [
        {f"a{i % 40}@x.invalid", f"b{i % 7}@x.invalid"} if i < 70 else set()
        for i in range(150)
    ]
    terms = [set(re.findall(r"\w+", prose(i, 120))) for i in range(150)]
    doc_freqs = Counter(token for tokens in emails + terms for token in tokens)
    pair_counts = Counter(
        (email, term)
        for doc_emails, doc_terms in zip(emails, terms)
        for email in doc_emails
        for term in doc_terms
    )
    disclosing_pairs = {
        (email, term)
        for (email, term), n in pair_counts.items()
        if n >= 2
        and 1 + math.log(n / doc_freqs[term]) / math.log(150 / doc_freqs[email]) >= 0.8
    }
    assert disclosing_pairs
    rows = [(i, " ".join([*emails[i], prose(i, 120)])) for i in range(150)]
    for i, _, spans in sanitise(create_documents_df(spark, rows)).collect():
        redacted_terms = {
            rows[i][1][start:end] for kind, start, end in spans if kind != "email"
        }
        assert redacted_terms == {
            term
            for email, term in disclosing_pairs
            if email in emails[i] and term in terms[i]
        }


def test_redacts_protected_terms_listed_in_policy(spark):
    rows = [
        (i, f"the Gloompox needs zorbamol{'!' * i if i < 3 else i}") for i in range(4)
    ]
    rows += [
        (4, "the zorbamol"),
        *((i, f"the cat needs food{i}") for i in range(5, 60)),
    ]
    policy = RedactionPolicy({"gloompox"}, broader={"zorbamol": "zorbamol"})
    texts = dict(
        sanitise(create_documents_df(spark, rows), policy)
        .select("doc_id", "text")
        .collect()
    )
    assert (texts[0], texts[3]) == (
        "the [protected] needs [term]",
        "the [protected] needs zorbamol3",
    )


def test_handles_edge_case_rows_and_entity_in_every_document(spark):
    rows = make_edge_case_rows()
    expected_df = create_documents_df(
        spark, [(doc_id, text or "") for doc_id, text in rows]
    )
    assert to_multiset(
        sanitise(create_documents_df(spark, rows)), "doc_id", "text"
    ) == to_multiset(expected_df, "doc_id", "text")
    shared_entity_df = sanitise(
        create_documents_df(spark, [(None, "ask 10.0.0.1")] * 3)
    )
    assert to_multiset(shared_entity_df, "text") == {("ask [ip]",): 3}
    assert sanitise(create_documents_df(spark, [])).collect() == []


def test_query_reports_overlapping_spans_as_code_point_offsets(spark, tmp_path):
    text = "😀 +4222222222222 x 10.0.0.1@example.invalid 1.2.3.999"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "email:19:43,ip:19:27,card:3:16,phone:2:16"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert queries.personal_data(spark, str(tmp_path)).collect() == [
        (1, 1, 1, 1, 1, digest, expected_spans, 0, 0, "😀 [phone] x [email] 1.2.3.999")
    ]
