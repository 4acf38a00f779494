"""Tests that business key collisions under each collation match Unicode normalization."""

import unicodedata
from collections import Counter

import pytest

from shiftledger.plans.quality.checks import check_unique_keys
from shiftledger.plans.quality.text_keys import collation_conflicts
from tests.support.frames import to_multiset

NAMES = [
    "Győr",
    "Győr",
    "GYŐR  ",
    "Gyor",
    " Győr",
    "Pécs",
    "Pécs",
    "Vác",
    "Vác ",
    "Érd",
    "Érd",
]


def strip_accents(name):
    return "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )


COLLATION_NORMALIZERS = {
    None: lambda name: name.lower().rstrip(" "),
    "UNICODE": lambda name: unicodedata.normalize("NFC", name),
    "UNICODE_CI_RTRIM": lambda name: unicodedata.normalize("NFC", name)
    .lower()
    .rstrip(" "),
    "UNICODE_CI_AI_RTRIM": lambda name: strip_accents(name).lower().rstrip(" "),
}


@pytest.fixture
def source(export):
    sites = [{"site_name": name} for name in NAMES] + [
        {"site_name": "Győr", "client_company_id": 2}
    ]
    return export(client_site=sites)


@pytest.mark.parametrize("collation", COLLATION_NORMALIZERS)
def test_keys_are_duplicates_when_normalized_forms_match(
    any_session, source, collation
):
    normalized_keys = list(map(COLLATION_NORMALIZERS[collation], NAMES))
    groups = (
        (n, normalized_keys.count(key), normalized_keys.index(key) + 1)
        for n, key in enumerate(normalized_keys, 1)
    )
    duplicates_df = check_unique_keys(
        any_session, source, ["client_site"], collation=collation
    )
    assert to_multiset(duplicates_df, "row_id", "copies", "first_row_id") == Counter(
        g for g in groups if g[1] > 1
    )


def test_conflicts_report_strictest_matching_collation(spark, source):
    assert dict(
        to_multiset(collation_conflicts(spark, source), "row_id", "collation").keys()
    ) == {
        **dict.fromkeys((6, 7), "UTF8_BINARY"),
        **dict.fromkeys((8, 9), "UTF8_BINARY_RTRIM"),
        **dict.fromkeys((1, 3), "UTF8_LCASE_RTRIM"),
        **dict.fromkeys((2, 10, 11), "UNICODE_CI_RTRIM"),
        4: "UNICODE_CI_AI_RTRIM",
    }
