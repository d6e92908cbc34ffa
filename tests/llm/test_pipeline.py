from __future__ import annotations

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    clashes_survive,
    documents,
    records,
    table,
    with_conflicting_columns,
)
from wardlight.llm.queries import default_tokenizer_path


def test_all_stages_handle_edge_case_rows(spark, small_dir, tmp_path):
    rows = [tuple(doc.values())[:4] for doc in table(small_dir, "documents")]
    longest = max(rows, key=lambda row: len(row[1]))
    unique_text = " ".join(reversed(longest[1].split()))
    # The password is a dummy test value.
    rows += [
        (900, None),
        (901, ""),
        (902, "1 2 3"),
        (903, f"{longest[1]} more"),
        longest,
    ]
    rows += [(None, f"{unique_text} password=hunter2000", None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(small_dir)).write.parquet(str(tmp_path / name))
        input_df = docs
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = records(docs)
        if stage is not corpus_pipeline.pack:
            assert docs.dtypes == input_df.dtypes and all(
                map(clashes_survive, outputs[name])
            )

    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in outputs.items()
    }
    assert {row[0] for row in rows} - set(id_counts["language_id"]) == {900, 901, 902}
    assert 903 not in id_counts["near_dedup"] and set(
        id_counts["near_dedup"].values()
    ) == {1}
    assert (
        id_counts["secret_scan"] == id_counts["near_dedup"]
        and longest[0] in id_counts["secret_scan"]
    )
    [redacted] = [row for row in outputs["secret_scan"] if row["doc_id"] is None]
    assert (
        redacted["text"].endswith("password=[REDACTED]")
        and redacted["lang"] is not None
    )
    assert redacted["n_chars"] == len(redacted["text"])
    assert set(id_counts["source_mixing"].values()) == {1, 2}

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [row["text"] for row in outputs["source_mixing"]]
    )
    packed = np.frombuffer(
        b"".join(piece["ids"] for piece in outputs["best_fit_packing"]), "<u4"
    )
    assert Counter(packed.tolist()) == Counter(
        id_ for enc in encodings for id_ in [*enc.ids, 0]
    )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
