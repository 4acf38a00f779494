"""Passage deduplication keeps the first occurrence and reports spans as offsets into the original text."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from shiftledger.llm.repeated_passages import (
    UNIT_KINDS,
    PARAGRAPH_BREAK,
    SegmentationConfig,
    drop_repeated_passages,
    find_repeated_units,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
)


def test_line_deduplication_matches_sequential_reference(either_plan):
    lines = [prose(f"line {i}", 3 + i) for i in range(12)]
    formatters = (str, str.upper, lambda line: "  " + line.replace(" ", "\t "))
    rows = [
        (
            i,
            "\n".join(formatters[(i + k) % 3](lines[i * k % 12]) for k in range(5))
            + "\n😀",
        )
        for i in range(45)
    ]
    seen, expected = set(), Counter()
    for doc_id, text in rows:
        retained_lines = []
        for line in text.splitlines(keepends=True):
            key = tuple(line.casefold().split())
            retained_lines += [line] * (len(key) < 6 or key not in seen)
            seen.add(key)
        expected[doc_id, "".join(retained_lines)] += 1

    docs_df = create_documents_df(either_plan, rows[::-1])
    result = drop_repeated_passages(
        docs_df, SegmentationConfig(min_words=6, sentences=False)
    ).collect()
    assert Counter(row[:2] for row in result) == expected
    for doc_id, text, removed_spans, kinds in result:
        assert kinds == [["whole"]] * len(removed_spans)
        removed_offsets = {
            offset for start, end in removed_spans for offset in range(start, end)
        }
        assert text == "".join(
            char
            for offset, char in enumerate(rows[doc_id][1])
            if offset not in removed_offsets
        )


def test_detects_duplicate_passage_within_line(spark):
    passage = prose("passage", 70)
    rows = [(i, f"{prose(i, 40)} own{i} {passage} {prose(-i, 40)}") for i in (1, 2, 3)]
    rows.append((4, prose(4, 500)))
    result = {
        row.doc_id: row
        for row in drop_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert result[1].removed == result[4].removed == []
    for doc_id, text in rows[1:3]:
        [(start, end)] = result[doc_id].removed
        assert text[start:end] == passage + " "


def test_ngram_deduplication_matches_brute_force(either_plan):
    rng = random.Random(0)
    source_words = prose("source", 900).replace(".", "").replace("si", "ß").split()

    def make_fragment():
        start = rng.randrange(len(source_words))
        unique_words = [f"😀{rng.random()}" for _ in range(rng.randrange(4))]
        words = (
            unique_words
            + source_words[start : start + rng.choice([30, 50, 51, 52, 76, 140])]
        )
        return rng.choice([str, str.upper])(
            rng.choice([" ", "\t ", "\u00a0"]).join(words)
        )

    texts = [
        " ".join(make_fragment() for _ in range(rng.randint(1, 3))) for _ in range(60)
    ]
    texts += [texts[5], "tick tock " * 80, ""]
    for n_words in (50, 51):
        passage = " ".join(f"w{n_words}x{i}" for i in range(n_words))
        texts += [f"a {passage} b {passage} c", passage]

    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed_indices = text.casefold().split(), set()
        for start in range(len(words) - 50):
            ngram = tuple(words[start : start + 51])
            removed_indices.update(range(start, start + 51) if ngram in seen else ())
            seen.add(ngram)
        words_with_whitespace = re.findall(r"\S+\s*", text)
        expected[doc_id] = "".join(
            word
            for i, word in enumerate(words_with_whitespace)
            if i not in removed_indices
        )

    docs_df = create_documents_df(either_plan, list(enumerate(texts))[::-1])
    assert (
        dict(drop_repeated_passages(docs_df).select("doc_id", "text").collect())
        == expected
    )


def test_detects_duplicate_passage_wrapped_across_short_lines(spark):
    words = prose("wrapped", 60).replace(".", "").split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, 60, 6)]
    rows = [
        (1, "\n".join(["first", *lines, "one"])),
        (2, "\n".join(["second", *lines, "two"])),
        (3, "third\n" + "\n\n \n".join(lines) + "\nthree"),
        (4, "\n".join(["fourth", *lines[:2], "four"])),
        (5, "\n\n\n" + "\n\n".join(prose(i, 6) for i in range(9))),
    ]
    result = to_multiset(
        drop_repeated_passages(create_documents_df(spark, rows)), "doc_id", "text"
    )
    assert result == Counter(
        [rows[0], (2, "second\ntwo"), (3, "third\nthree"), *rows[3:]]
    )


def test_reports_unit_kinds_for_each_removed_span(spark):
    line, sentence, word_sequence, long_line = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (
            ("line", 20),
            ("sentence", 20),
            ("run", 60),
            ("long", 60),
        )
    )
    rows = [
        (i, f"{line}\na{i}. {sentence}. b{i} {word_sequence} c{i}\n{long_line}\nd{i}")
        for i in (1, 2)
    ]
    result_df = drop_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "removed_kinds"
    )
    assert dict(result_df.collect()) == {
        1: [],
        2: [["whole"], ["sentences"], ["words"], ["whole", "words"]],
    }


def test_finds_duplicate_paragraphs_with_custom_rank(spark):
    paragraph = f"{prose(1, 10)}\n{prose(2, 10)}"
    docs_df = create_documents_df(
        spark,
        [(1, f"{paragraph}\n \nend"), (2, f"top\n\n{paragraph}"), (None, paragraph)],
    )
    duplicates_df = find_repeated_units(
        docs_df,
        SegmentationConfig(PARAGRAPH_BREAK, sentences=False),
        rank=-col("doc_id"),
    )
    assert to_multiset(duplicates_df.drop("text_hash")) == {
        (1, 0, len(paragraph) + 3, UNIT_KINDS.index("whole"), 2, 5): 1,
        (None, 0, len(paragraph), UNIT_KINDS.index("whole"), 2, 5): 1,
    }


def test_removes_only_duplicate_text_from_edge_case_rows(spark):
    expected_changes = {None: "", "echo " * 3000: "echo "}
    for rows in ([], make_edge_case_rows()):
        result_df = drop_repeated_passages(create_documents_df(spark, rows))
        expected = Counter((i, expected_changes.get(text, text)) for i, text in rows)
        assert to_multiset(result_df, "doc_id", "text") == expected
