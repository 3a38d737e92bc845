"""Fast whole-text encoding with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How byte-level tokenizers split a text unless their file says otherwise, and a
# common pattern of tokenizers that drop white space.
_SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_UNSPACED = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The same in the terms of ``re``, for texts without the unusual characters below.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f"
_CONTRACTIONS = "'(?:[stmd]|re|ve|ll)"
_SPLITS = {
    _SPACED: re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+|{_CONTRACTIONS}| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+").findall,
    _UNSPACED: re.compile(rf"[{_LETTERS}]+|[0-9]|{_CONTRACTIONS}|[^\s{_LETTERS}0-9]+").findall,
}

# Runs of signs, which are words of their own, but not apostrophes alone, which may begin a contraction.
_SIGNS = "'*[^'{0}][^{0}]*".format(f"\t-\r \xa0{_LETTERS}0-9")

# Characters that are letters, digits or spaces to one library and not to the other, or may be.
_UNUSUAL = re.compile("[^\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u017f\u2010-\u2027\u2030-\u205e]")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level models have for each byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Calls a function once for each key."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self[key] = self._function(key)
        return value


class TextEncoder:
    """Encodes UTF-8 texts to token ids, reusing the ids of words seen before.

    Tokenizers split a text by a pattern and encode each word on its own. Here, each
    distinct word is encoded once and then looked up. Texts with unusual characters or
    special tokens, and all texts of other kinds of tokenizers, are encoded whole. The
    ids always equal those of ``encode(text, add_special_tokens=False)``.
    """

    _MAX_WORDS = 500_000  # remembered at a time, which bounds the memory
    _BYTES = 8 << 20  # of texts whose words are looked up together

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = [t["content"] for t in spec.get("added_tokens") or []]
        self._split, self._lower = _splitter(spec)
        self._letters = _byte_letters()
        self._words, self._older = _Remembered(self._recall), {}

    @property
    def vocab_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _make_room(self) -> None:
        """Forget words not seen for long, once there are many."""
        if len(self._words) > self._MAX_WORDS // 2:
            self._words, self._older = _Remembered(self._recall), self._words

    def _recall(self, word: str) -> bytes:
        return self._older.get(word) or self._learn(word)

    def _learn(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            letters = word.replace(" ", self._letters[32])
        else:
            letters = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        if self._split is None or _UNUSUAL.search(text) or any(s in text for s in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        self._make_room()
        return np.frombuffer(b"".join(map(self._words.__getitem__, self._parts(text))), np.uint32)

    def _parts(self, text: str) -> list[str]:
        return self._split(unicodedata.normalize("NFC", text).lower() if self._lower else text)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow array, as by ``encode``.

        If words never hold white space, equal runs between white space are encoded once for many texts.
        """
        step = max(1, len(texts) * self._BYTES // max(texts.nbytes, 1))
        for at in range(0, len(texts), step):
            some = texts.slice(at, step)
            yield from self._encode_runs(some) if self._split is _SPLITS[_UNSPACED] else map(self.encode, some.to_pylist())

    def _encode_runs(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _UNUSUAL.pattern)
        for special in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        plain = pc.if_else(whole, pa.scalar("", texts.type), texts)
        plain = pc.replace_substring(plain, "\u0130", "i\u0307")  # the one letter that gets a sign when lowered
        runs = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, _SIGNS, r" \0 "))
        found = runs.flatten().dictionary_encode()
        distinct = self._look_up(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, data = pa.array(distinct, pa.large_binary()).take(found.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[runs.offsets.to_numpy()] // 4
        ids = np.frombuffer(data or b"", np.uint32, cuts[-1])
        for i, alone in enumerate(whole.to_pylist()):
            yield self.encode(texts[i].as_py()) if alone else ids[cuts[i] : cuts[i + 1]]

    def _look_up(self, runs: list[str]) -> list[bytes]:
        """The ids of each run of characters without white space; most runs are single words."""
        self._make_room()
        known, words = self._words.get, self._words.__getitem__
        return [known(run) or b"".join(map(words, self._parts(run))) for run in runs]


def _splitter(spec: dict):
    """How a tokenizer splits texts, and whether it lowers them first; None if neither kind known here."""
    before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    steps = before.get("pretokenizers") or [before]
    byte_level = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
    if spec["model"]["type"] != "BPE" or not byte_level:
        return None, False
    if normal is None and len(steps) == 1 and steps[0].get("use_regex"):
        return _SPLITS[_SPACED], False
    kinds = [n["type"] for n in (normal or {}).get("normalizers", [])]
    first = steps[0]
    if kinds == ["NFC", "Replace", "Lowercase"] and first.get("behavior") == "Removed" and first.get("invert"):
        return _SPLITS.get(first["pattern"].get("Regex")), True
    return None, False


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a file, kept by each Python worker from one task to the next."""
    return TextEncoder(path)


def narrow_type(vocab_size: int) -> str:
    """The smallest little-endian unsigned type that holds every id."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"
