"""Jobs over the tables of a corpus folder, against plain Python versions of their results."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from marketlens.llm import jobs
from tests.llm import brute

# Made-up texts with credentials that no service has issued, copies, and words to be found.
TEXTS = ["password = 'abcdEFGH1234' and AKIA" + "Z" * 16, None, "", "0123456789abcdef0 API_KEY:short",
         "the cat sat on the mat " * 12, "the cat sat on the mat " * 12, "Token: " + "x" * 12 + " é " + "f" * 20]
PATTERNS = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
LEAST = {"assign": 12, "access": 18, "hex": 16}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_secrets_with_a_lasting_ledger(spark, corpus, scratch):
    found = {r.doc_id: r for r in jobs.document_secrets(spark, corpus, f"{scratch}/ledger").collect()}
    for key, text in enumerate(TEXTS):
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "", re.ASCII)
                       if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert found[key].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        count = Counter(kind for *_, kind, _ in spans)
        assert (found[key].n_assign, found[key].n_access, found[key].n_hex) == (
            count["assign"], count["access"], count["hex"])
    known = spark.read.parquet(f"{scratch}/ledger").count()
    assert known == len({t or "" for t in TEXTS})
    again = jobs.document_secrets(spark, corpus, f"{scratch}/ledger").collect()
    assert {r.doc_id: r for r in again} == found
    assert spark.read.parquet(f"{scratch}/ledger").count() == known  # nothing was scanned again


def test_fingerprints_in_hexadecimal(spark, corpus):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, corpus).collect()}
    groups = brute.groups([(i, brute.fingerprint(t)) for i, t in enumerate(TEXTS)], 4)
    assert found == {i: (f"{p:016x}", least) for i, p, least, _ in groups}


def test_shards_of_equal_bytes(spark, corpus):
    rows = jobs.document_shards(spark, corpus).collect()
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
    slots = Counter((r.shard, r.slot) for r in rows)
    count = Counter(r.shard for r in rows)
    assert set(slots) == {(s, i) for s, n in count.items() for i in range(n)} and max(slots.values()) == 1


def test_kept_words_are_hashed(spark, corpus):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.documents_without_repeats(spark, corpus).collect()}
    assert found == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                     for i, (text, n, gone) in enumerate(brute.without_repeats(TEXTS, 35))}
