"""Alignment of two tokenizers, against a comparison of all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.test_operators import documents, prose
from vitrina.llm import alignment


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Aligner(os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE))


def slow_alignment(aligner, text):
    """Counts, groups and linked pairs, from both tokenizers' ids for the whole text."""
    nothing = (0, 0, 0, 0, "", {})
    if not text:
        return nothing
    ids = [aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)]
    parts = [[own[x] for x in found] for own, found in zip(aligner.tokens, ids, strict=True)]
    if any(b"".join(x) != (" " + text).encode() for x in parts):
        return nothing
    a, b = ([(end - len(x), end) for x, end in zip(own, accumulate(map(len, own)), strict=True)] for own in parts)
    links = Counter(ids[0][i] << 32 | ids[1][j] for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1])
    cuts = sorted({x[1] for x in a} & {y[1] for y in b})
    groups = ["|".join(",".join(str(i) for i, x in zip(own, spans, strict=True) if low < x[1] <= high) for own, spans in zip(ids, (a, b), strict=True))
              for low, high in zip([0, *cuts], cuts, strict=False)]
    return len(a), len(b), len(cuts), sum(links.values()), hashlib.sha256(";".join(groups).encode()).hexdigest(), dict(links)


def test_texts_of_all_kinds(aligner):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAthe  \n\t\xa0's1½_-.,éİΣ́中😀‍ก\x1c\x85<0x41>" + "▁" * (k % 50 == 0), k=rng.randrange(40))) for k in range(2000)]
    texts += [None, "", " ", "a ", " a", "a  b\n  c", "x\n \ny", "</s> <|endoftext|>", "中文" * 500, "it's I'm", prose(1, 300)]
    for text, (*counts, pairs, links) in zip(texts, aligner.rows(texts), strict=True):
        assert (*counts, dict(zip(map(int, pairs), map(int, links), strict=True))) == slow_alignment(aligner, text), text


def test_tokens_that_share_a_character():
    assert alignment.token_ends([(0, 4), (3, 4), (4, 5)], [b" \xe4\xb8", b"\xad", b"x"]) == [3, 4, 5]


def test_counts_over_the_corpus(spark, aligner):
    texts = {k: prose(k % 7, 40) for k in range(30)} | {40: None, 41: "", 42: "a▁b", 43: "中文 é " * 30}
    rows = [*texts.items(), (43, texts[43])]  # a row given twice is two documents
    slow = [(k, slow_alignment(aligner, t)) for k, t in rows]
    held = Counter(pair for _, x in slow for pair in x[5])
    best = {}
    for pair, n in held.items():
        best[pair >> 32] = max(n, best.get(pair >> 32, 0))
    want = sorted((k, *x[:4], sum(n for p, n in x[5].items() if held[p] == best[p >> 32]), sum(n * held[p] for p, n in x[5].items()), x[4]) for k, x in slow)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = alignment.with_translations(alignment.align_tokens(documents(spark, rows))).select(columns).collect()
    assert sorted(map(tuple, found)) == want
    assert alignment.with_translations(alignment.align_tokens(documents(spark, []))).count() == 0
