"""Token ids of many texts by a public tokenizer file, looked up word by word.

Tokenizers that cut a text into words by a pattern and drop the white space
encode each word on its own. Then every distinct word is merged once and the
texts are assembled from the results, which gives exactly the ids the
tokenizers library gives for whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from boardlens.llm.words import coded_words, spread

DEFAULT_FILE = "word_bpe_49k.json"
#: Latin letters and general punctuation: here lower-casing, composition and letter
#: classes are the same in every library, but for U+0130 (capital I with a dot), whose
#: lower-case form has one or two characters. Texts with other characters, and texts
#: with special tokens, are encoded by the tokenizers library itself.
PLAIN = r"\x01-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}\x{2030}-\x{205E}\x{20AC}"
#: About how many bytes of distinct pieces a worker remembers before it starts afresh,
#: and what an entry takes besides its text and ids.
MEMORY_BYTES = 150_000_000
ENTRY_BYTES = 200


def read_spec(path: str | None = None) -> str:
    """The text of a tokenizers-library file (default: the word tokenizer in $TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_names() -> dict[int, str]:
    """How byte-level vocabularies write the bytes of Latin text."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    names = {}
    for code in [*range(1, 0x800), 0x2014, 0x20AC]:
        names.update(zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0]))
    return names


class WordTokenizer:
    """Ids and counts of tokens, worked out per distinct word.

    ``whole`` maps the words that are one vocabulary entry and stay one token
    when encoded alone (see :func:`whole_tokens`) to their ids.
    """

    def __init__(self, spec: str, whole: dict[str, int]):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.whole = {word: id_.to_bytes(4, "little") for word, id_ in whole.items()}
        self.words = regex.compile(word_pattern(spec)).findall
        self.merged: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held_bytes = 0
        added = [regex.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.special = "|".join([f"[^{PLAIN}]", *added])
        names = _byte_names()
        self.byte_names = [names.get(byte, "") for byte in range(256)]

    def word_ids(self, word: str) -> bytes:
        """Little-endian ids of a word: a whole token directly, another by the vocabulary's merges."""
        ids = self.whole.get(word) or self.merged.get(word)
        if ids is None:
            named = "".join([self.byte_names[byte] for byte in word.encode()])
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.library.model.tokenize(named)])
            self.merged[word] = ids
        return ids

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces between white space, remembered for the worker's next texts."""
        if self.held_bytes > MEMORY_BYTES:
            self.pieces.clear()
            self.merged.clear()
            self.held_bytes = 0
        known = self.pieces
        for piece in pieces:
            if piece not in known:
                ids = known[piece] = b"".join([self.word_ids(word) for word in self.words(piece)])
                # The words of a piece are remembered too.
                self.held_bytes += ENTRY_BYTES + 2 * (len(piece) + len(ids))
        return [known[piece] for piece in pieces]

    def _coded(self, texts: pa.Array):
        """Which texts the library must encode, the coded pieces of the others, and the pieces' ids."""
        other = pc.match_substring_regex(texts, self.special)
        pieces = coded_words(pc.utf8_lower(pc.if_else(other, "", texts)))
        ids = self.ids_of(pieces.distinct.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        before = np.concatenate(([0], np.cumsum(lengths[pieces.codes])))[pieces.starts]
        return np.flatnonzero(other.to_numpy(zero_copy_only=False)), pieces.codes, ids, lengths, before

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text (NULL: as empty)."""
        texts = pc.fill_null(texts, "")
        other, _, _, _, before = self._coded(texts)
        counts = np.diff(before)
        for i in other:
            counts[i] = len(self._library_ids(texts[i].as_py()))
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's begin (with the end of the last)."""
        texts = pc.fill_null(texts, "")
        other, codes, ids, lengths, before = self._coded(texts)
        first = np.cumsum(lengths) - lengths
        joined = np.frombuffer(b"".join(ids), "<u4")[spread(first[codes], lengths[codes])]
        if not len(other):
            return joined, before
        parts = np.split(joined, before[1:-1])
        for i in other:
            parts[i] = np.array(self._library_ids(texts[i].as_py()), np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))


def word_pattern(spec: str) -> str:
    """The pattern of the words; an error for tokenizers that don't drop white space between words."""
    model = json.loads(spec)
    steps = (model.get("pre_tokenizer") or {}).get("pretokenizers", [])
    changes = [s["type"] for s in (model.get("normalizer") or {}).get("normalizers", [])]
    if (
        [s["type"] for s in steps] != ["Split", "ByteLevel"]
        or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
        or changes != ["NFC", "Replace", "Lowercase"]
    ):
        raise ValueError("the tokenizer must lower-case texts, cut them into words and drop white space")
    return steps[0]["pattern"]["Regex"]


@lru_cache(maxsize=1)
def whole_tokens(spec: str) -> dict[str, int]:
    """Words that encode alone as one token, with its id.

    Every vocabulary string that can end a word is put through the whole
    tokenizer once; only those that come out as a single token are taken, so a
    lookup in the result never disagrees with the merges.
    """
    library = Tokenizer.from_str(spec)
    bytes_of = {name: byte for byte, name in _byte_names().items()}
    ending = json.loads(spec)["model"].get("end_of_word_suffix") or ""
    words = []
    for entry in library.get_vocab():
        codes = [bytes_of.get(name) for name in entry.removesuffix(ending)]
        if entry.endswith(ending) and codes and None not in codes:
            words.append(bytes(codes).decode(errors="replace"))
    encoded = library.encode_batch(words, add_special_tokens=False)
    return {word: e.ids[0] for word, e in zip(words, encoded) if len(e.ids) == 1 and word == word.lower()}
