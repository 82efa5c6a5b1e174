"""Token ids of texts, with a cache of words."""

from __future__ import annotations

import os
import string
from array import array
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000   # most words and stems kept
# Characters that Python takes for white space and tokenizers may not, or the other way round.
_ODD = "\x1c\x1d\x1e\x1f\x85᠎"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class _Cache(dict):
    """Ids of words; those of the latest texts are in ``fresh`` if not here."""

    fresh: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.fresh[word]


class WordTokenizer:
    """Ids by a tokenizer whose tokens never hold or depend on white space, nor join letters and marks.

    White space then cuts a text into words with ids of their own, and a word into its stem and the
    ASCII marks after it. Most words and stems of a corpus come again and again, so each is encoded
    once and looked up after that. With ``special``, the names of special tokens in a text give these
    tokens; else they are text like any other.
    """

    def __init__(self, path: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [*_ODD, *(x.content for x in added if special)]  # texts with these are encoded in one piece
        self.cache = _Cache()
        letters = string.ascii_lowercase
        self.any_case = len(set(self._encode([letters.upper(), letters]))) == 1
        # Whether such letters reach the tokenizer's model as they are, in one piece.
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.direct = self.any_case and before is not None and cut is not None and (
            [x for x, _ in cut.pre_tokenize_str(before.normalize_str(letters))] == [letters])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of stems and marks; stems of plain letters skip all steps before the model."""
        plain = {x for x in parts if x.isascii() and x.isalpha()} if self.direct else set()
        rest, tokens = list(parts - plain), self.tokenizer.model.tokenize
        found = dict(zip(rest, self._encode(rest), strict=True))
        found.update([(x, array("I", [token.id for token in tokens(x)]).tobytes()) for x in plain])
        return found

    def _parts(self, word: str) -> tuple[str, str]:
        """Stem and marks with the word's ids; the stem is in lower case where that makes no difference."""
        stem = word.rstrip(string.punctuation)
        if not stem.lower()[-1:].isalnum():  # marks next to other marks may share a token
            return word, ""
        return stem.lower() if self.any_case and stem.isascii() else stem, word[len(stem):]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each of these different words."""
        known = self.cache
        new = {word: self._parts(word) for word in words if word not in known}
        if new:
            known.fresh = fresh = self._encode_parts(set().union(*new.values()).difference(known))
            fresh.update([(word, known[stem] + known[marks]) for word, (stem, marks) in new.items()])
            if len(known) + len(fresh) <= CACHED_WORDS:  # later, frequent words are in
                known.update(fresh)
        return list(map(known.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for a null text."""
        odd = {k for k, text in enumerate(texts) if text and any(x in text for x in self.whole)}
        plain = pa.array(["" if k in odd else text or "" for k, text in enumerate(texts)], pa.large_string())
        words = pc.utf8_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        known = self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        which = coded.indices.to_numpy()
        n = sizes[which]
        ends = np.concatenate(([0], np.cumsum(n)))
        # Each word's ids are a stretch of all known ids; shifts lead from places in the texts to places there.
        shifts = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shifts, n) + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy()].tolist()
        return [self._encode([texts[k]])[0] if k in odd else ids[a:b].tobytes() for k, (a, b) in enumerate(pairwise(bounds))]


@cache
def shared_tokenizer(path: str, special: bool = False) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for the next tasks of this process."""
    return WordTokenizer(path, special)
