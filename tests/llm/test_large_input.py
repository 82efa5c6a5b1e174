"""Corpus operators on broken, long and numerous input, and on other tokenizers."""

import base64
import hashlib
import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_operators import as_dict, documents, prose
from vitrina.llm import captures, html_text, packing, quality, repeats, token_files
from vitrina.llm.common import reading_tasks, scratch_path
from vitrina.llm.tokens import default_tokenizer


@pytest.mark.parametrize("piece", ["<a ", "<a x='y' ", "<p class=b>", "<", "<a b=\"c'>", "<!- "])
def test_pages_with_a_quote_that_is_never_closed(piece):
    text = "The first of the parts is here, and it was written for you with care. " * 3
    start = time.monotonic()
    html_text.main_text(f"<article><p>{text}</p></article>" + piece * ((1 << 20) // len(piece)) + '"')
    assert time.monotonic() - start < 20
    assert html_text.main_text(f'<article><p title="no end>{text}</p></article>') == text.strip()


def test_special_tokens_in_texts(spark, tmp_path):
    docs = documents(spark, [(1, "a <|endoftext|> b"), (2, "a<|endoftext|>b"), (3, "A <|ENDOFTEXT|>")])
    plain = Tokenizer.from_file(default_tokenizer())
    for row in packing.token_pieces(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*plain.encode(row["text"], add_special_tokens=False).ids, 0]
    where = token_files.write_token_files(docs, f"file://{tmp_path}")
    counts = where.join(token_files.token_counts(where.select("file")), ["file", "position"]).collect()
    assert len(counts) == 3 and {r["doc_id"]: r["n_tokens"] for r in counts}[1] == 8


def test_large_vocabularies(spark, tmp_path):
    """Ids beyond 16 bits, one of which would be the separator if it were cut."""
    separator = 3
    words = {"[UNK]": 0} | {f"w{k}": k for k in range(1, 70_000)}
    model = {"type": "WordLevel", "vocab": words, "unk_token": "[UNK]"}
    parts = dict.fromkeys(["truncation", "padding", "normalizer", "post_processor", "decoder"])
    (tmp_path / "words.json").write_text(json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}, "model": model, **parts}))
    file = str(tmp_path / "words.json")
    docs = documents(spark, [(1, f"w{65536 + separator} w5"), (2, "w69999"), (3, None)])
    where = token_files.write_token_files(docs, f"file://{tmp_path}/tokens", file, separator)
    counts = token_files.token_counts(where.select("file"), separator, width=token_files.id_bytes(file))
    assert {r["doc_id"]: r["n_tokens"] for r in where.join(counts, ["file", "position"]).collect()} == {1: 2, 2: 1, 3: 0}
    assert token_files.id_bytes() == 2


def test_reads_are_spread_over_tasks(spark, tmp_path):
    """Rows that name a few thousand blocks are small, but not what they stand for."""
    (tmp_path / "tokens").write_bytes(np.full(3 << 20, token_files.SEPARATOR, "<u2").tobytes())
    counts = token_files.token_counts(spark.createDataFrame([(f"file://{tmp_path}/tokens",)], "file string"), block=2000)
    assert counts.count() == 3 << 20 and len(counts.inputFiles()) >= 4
    assert reading_tasks(spark, 100 << 30) == 1600 and reading_tasks(spark, 0) == 1


def test_strings_just_under_and_over_the_depth(spark):
    """Thousands of documents, each with a string of 380 to 420 bytes that another one has too."""
    rng, texts = random.Random(7), {}
    for k in range(0, 4000, 2):
        shared = (prose(k, 90) + "é" * 5)[:380 + k % 41]
        for doc in (k, k + 1):
            texts[doc] = f"{prose(10_000 + doc, rng.randrange(20))}{doc}#{shared}#{doc}{prose(20_000 + doc, rng.randrange(20))}"
    raw = {k: t.encode() for k, t in texts.items()}
    places = {}
    for k, text in raw.items():
        for i in range(len(text) - 399):
            places.setdefault(hash(text[i:i + 400]), []).append((k, i))
    gone = {k: np.zeros(len(t) + 1, bool) for k, t in raw.items()}
    for found in places.values():
        for k, i in found if len(found) > 1 else []:
            gone[k][i:i + 400] = True
    found = as_dict(repeats.remove_repeats(documents(spark, texts.items()), repeats.BYTES, keep_first=False))
    for k, text in raw.items():
        kept = bytes(x for x, y in zip(text, gone[k].tolist(), strict=False) if not y)
        spans = int((gone[k][:-1] & ~np.append(False, gone[k][:-2])).sum())
        row = found[k]
        assert (row["n_symbols"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
            len(text), int(gone[k].sum()), spans, hashlib.sha256(kept).hexdigest())
    assert 0 < sum(x["n_removed"] == 0 for x in found.values()) < len(found)


def test_records_say_what_they_hold(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "v", "same"), (3, None, None), (4, "w", "é")], "page_id bigint, url string, html string")
    folder = scratch_path(spark, "test-archives")
    index = captures.write_index(captures.write_archives(pages, folder), folder)
    found = as_dict(captures.read_records(captures.find_captures(pages, index)), "page_id")
    for k, html, kind in ((1, "same", "revisit"), (2, "same", "response"), (3, "", "response"), (4, "é", "response")):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (found[k]["payload_digest"], found[k]["record_type"]) == (digest, kind)


def test_repeated_lines_are_counted(spark):
    texts = {1: "a b\n\na b\n a b\na b", 2: None, 3: "x\nx\r\nx", 4: "\n \n\n"}
    found = as_dict(quality.quality_verdicts(documents(spark, texts.items()).withColumn("line", F.lit(1))))
    for k, text in texts.items():
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert found[k]["n_dup_lines"] == len(lines) - len(set(lines))
