"""The corpus pipeline as a chain, on a small folder with one case for each stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    # Made-up prose: enough common words to pass the quality rules.
    prose = lambda n: " ".join(rng.choice(["the", "and", "of", "to", "with"]) if i % 3 == 0 else
                               "".join(rng.choice("abcdefghijklm") for _ in range(6)) for i in range(n)) + "."
    shared, item = f"{prose(12)}\n{prose(12)}", prose(40)
    first = f"{prose(80)}\n{shared}\n{prose(60)}"
    second = f"{prose(80)}\n{shared}\n{prose(60)}"
    texts = {1: first, 2: second, 3: "too short", 5: f"{prose(60)} {item} {prose(60)}", 6: prose(150), 7: None}
    texts[8] = texts[6]
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # All lines of a whole copy go; of the texts that are then empty, one stays.
    assert sorted(found) == [1, 2, 6, 8] and found.pop(8).text == ""
    assert found[1].text == first and found[6].text == texts[6]
    assert found[2].text == second.replace(f"\n{shared}", "") and found[2].n_chars == len(found[2].text)
    assert all(r.exact and r.piece_ids for r in found.values())
