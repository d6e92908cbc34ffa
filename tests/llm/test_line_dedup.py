from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    clashes_survive,
    documents,
    prose,
    records,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.line_dedup import remove_repeated_lines, remove_repeated_units
from wardlight.session import setting

LINE = "Été one two three four"


def brute_force(rows: list[tuple]) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, text in rows:
        kept_lines, removed_spans = [], []
        for line in re.finditer(r".*\n|.+", text or ""):
            words = tuple(re.findall(r"[^\W_]+", line[0].lower()))
            position = (doc_id, line.start())
            if not words or first_seen.setdefault(words, position) == position:
                kept_lines.append(line[0])
            else:
                removed_spans.append((*line.span(), *first_seen[words]))
        results.append((text and "".join(kept_lines), removed_spans))
    return results


def brute_force_with_passages(rows: list[tuple]) -> list[tuple]:
    def normalize_lines(text):
        matches = re.finditer(r".*\n|.+", text or "")
        normalized = [
            (" ".join(re.findall(r"[^\W_]+", m[0].lower())), m.span()) for m in matches
        ]
        return [line for line in normalized if line[0]]

    counts = Counter(line for _, text in rows for line, _ in normalize_lines(text))
    seen_windows, results = set(), []
    for (_, text), (_, dup_spans) in zip(rows, brute_force(rows)):
        dup_spans, lines, data = (
            {s[:2] for s in dup_spans},
            normalize_lines(text),
            (text or "").encode(),
        )
        removed_spans, dup_mask = [], bytearray(len(data))
        for n, (line, span) in enumerate(lines):
            short_and_rare = (
                len(line.split()) <= 3
                and len(line.encode()) <= 24
                and counts[line] <= 9
            )
            isolated = (
                sum(other in dup_spans for _, other in lines[max(n - 1, 0) : n + 2])
                == 1
            )
            if span in dup_spans and not (short_and_rare and isolated):
                removed_spans.append(span)
        for offset in range(len(data) - 99):
            if data[offset : offset + 100] in seen_windows:
                dup_mask[offset : offset + 100] = b"x" * 100
            seen_windows.add(data[offset : offset + 100])
        word_spans = [m.span() for m in re.finditer(rb"\S+", data)]
        for run in re.finditer(b"x+", dup_mask):
            in_run = [
                (a, b) for a, b in word_spans if run.start() <= a and b <= run.end()
            ]
            if len(in_run) >= 50:
                for match in re.compile(rb"\S(.*\S)?").finditer(
                    data, in_run[0][0], in_run[-1][1]
                ):
                    start, end = (
                        len(data[:byte_offset].decode()) for byte_offset in match.span()
                    )
                    if not any(a <= start and end <= b for a, b in removed_spans):
                        removed_spans.append((start, end))
        removed_offsets = {i for span in removed_spans for i in range(*span)}
        kept_text = text and "".join(
            ch for i, ch in enumerate(text) if i not in removed_offsets
        )
        results.append((kept_text, sorted(removed_spans)))
    return results


def test_matches_brute_force_on_edge_cases_with_hot_key(spark):
    texts = [None, "", "\n\n", f"😀\n{LINE}\nshort\n{LINE}"]
    texts += ["short\n  ÉTÉ, one  two - three: four!\r\nend"]
    texts += [f"{LINE} five", "\n".join(prose(5, n % 9_000) for n in range(20_000))]
    texts += [f"{prose(6, -n)}\n{LINE}\n" for n in range(10_000, 12_500)]
    rows = list(enumerate(texts))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = remove_repeated_units(
            with_conflicting_columns(documents(spark, rows[::-1]))
        )
        output = sorted(records(result_df), key=lambda row: row["doc_id"])
    actual = [
        (row["kept_text"], [tuple(s.values()) for s in row["removed"]])
        for row in output
    ]
    assert actual[3] == (f"😀\n{LINE}\nshort\n", [(31, 53, 3, 2)])
    assert actual[4] == ("end", [(0, 6, 3, 25), (6, 38, 3, 2)])
    assert actual == brute_force(rows)
    assert all(clashes_survive(row, but=["removed"]) for row in output)


def test_deduplicates_paragraphs_by_rank_with_null_and_duplicate_ids(spark):
    wrapped = LINE.replace(" two", "\ntwo")
    rows = [
        (1, f"{LINE}\n\nA"),
        (2, f"B\n \n{wrapped}"),
        (2, f"B\n \n{wrapped}"),
        (None, LINE),
    ]
    docs = documents(spark, rows).withColumn("tier", F.expr("IF(doc_id = 1, NULL, 5)"))
    actual = records(
        remove_repeated_units(docs, "paragraph", rank="tier").orderBy("doc_id")
    )
    assert [row["kept_text"] for row in actual] == ["", "A", rows[1][1], rows[1][1]]
    assert actual[1]["removed"] == [
        {"start": 0, "end": 24, "first_doc_id": 2, "first_start": 4}
    ]


def test_removes_duplicate_lines_of_any_length_in_scripts_without_spaces(spark):
    short_lines = "返回首页\n谢谢 very much\n"
    text = (
        f"本网站所有内容未经许可不得转载。\n{short_lines}このページの無断転載を禁じます"
    )
    result_df = remove_repeated_units(documents(spark, [(1, text), (2, text)])).orderBy(
        "doc_id"
    )
    assert [row.kept_text for row in result_df.collect()] == [text, ""]


def test_removes_frequent_consecutive_and_rare_short_duplicate_lines(spark):
    # The notice and the other lines are synthetic test data.
    notice = "All rights reserved.\n"
    block = "One\nTwo more\nAnd then three\n"
    separator = "\n* * *\n"
    cases = [
        (notice, notice),
        *[(f"Story {n}\n{notice}", f"Story {n}\n") for n in range(20)],
    ]
    cases += [("Buy now!\n" * 141, "Buy now!\n"), (block, block), (block, "")]
    cases += [("Rare", "Rare"), ("Before\nrare.\nAfter", "Before\nAfter")]
    cases += [(separator, separator)] * 2
    texts, expected = zip(*cases)
    result_df = remove_repeated_units(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert tuple(row.kept_text for row in result_df.collect()) == expected


def test_removes_duplicate_passages_within_lines_and_keeps_coincidental_matches(spark):
    # The passages and notices are synthetic test data.
    passage = prose(51, 1)
    quote = prose(30, 2)
    notice = "All rights reserved.\n"
    wrapped = passage.replace(" ", "\n", 1)
    cases = [(None, None), ("", ""), (f"First {wrapped} {quote}",) * 2]
    cases += [
        (f"😀 Next {wrapped} été", "😀 Next \n été"),
        (f"Cited: {quote} indeed",) * 2,
    ]
    cases += [("Dear Ann\nThanks\nBob",) * 2, ("Dear Cy\nthanks!\nDi",) * 2]
    cases += [
        (notice, notice),
        *[(f"Story {n}\n{notice}", f"Story {n}\n") for n in range(9)],
    ]
    cases += [("One\n\nTwo\n",) * 2, ("One\n\nTwo\nThree", "\nThree")]
    texts, expected = zip(*cases)
    rows = list(enumerate(texts))
    output = records(
        remove_repeated_lines(with_conflicting_columns(documents(spark, rows))).orderBy(
            "doc_id"
        )
    )
    actual = [
        (row["kept_text"], [tuple(s.values()) for s in row["removed"]])
        for row in output
    ]
    assert tuple(kept_text for kept_text, _ in actual) == expected
    assert actual == brute_force_with_passages(rows)
    assert all(clashes_survive(row, but=["removed"]) for row in output)


def test_empty_table(spark):
    assert remove_repeated_units(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in table(medium_dir, "documents")
    )
    expected = [
        (
            doc_id,
            kept_text,
            len(removed),
            len(text) - len(kept_text),
            [s[:2] for s in removed],
        )
        for (doc_id, text), (kept_text, removed) in zip(
            rows, brute_force_with_passages(rows)
        )
    ]
    assert sorted(queries.repeated_lines(spark, medium_dir).collect()) == expected
