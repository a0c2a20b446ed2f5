"""Byte-pair encoding of whole texts through their distinct words, and decoding.

Byte pairs never merge across words, so a word is encoded once however often it
occurs. Short words are encoded together, in rounds: each round merges, in every
word, the pair that merges first.

A long word would need many rounds. But the last token of a prefix depends on
nothing that follows it. Sorted, the long words are their trie read depth first,
and the last token of every prefix on the current path is kept. Each word starts
where it leaves the path of the one before, and its tokens are read back from its end.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split into words before bytes merge, given classes of letters, digits and white space.
SPLIT = " ?[{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{N}]+| ?[^{Z}{L}{N}]+|[{Z}]+(?![^{Z}])|[{Z}]+"
#: Characters of a text that are split into words at once.
PART = 1 << 20
#: Texts that are encoded or decoded at once.
ROWS = 1024
#: Encoded words that a task remembers.
REMEMBERED = 400_000
#: Bytes of the longest word that is encoded in rounds.
SHORT = 64
#: The time of a merge that never happens.
NEVER = np.iinfo(np.int64).max
#: Bytes that stand for themselves in a vocabulary file; the others are written as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _class(characters: Iterable[str]) -> str:
    """These characters, given in order, as ranges of a regular expression's character class."""
    codes = [ord(c) for c in characters]
    ranges = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if codes else []
    return "".join(f"{re.escape(chr(r[0]))}-{re.escape(chr(r[-1]))}" for r in ranges)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """What each id of the vocabulary file ``path`` stands for; all that decoding needs."""
    with open(path, encoding="utf-8") as lines:
        spec = json.load(lines)
    others = [b for b in range(256) if b not in PRINTABLE]
    byte = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = {i: bytes(map(byte.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    return tokens | {token["id"]: token["content"].encode() for token in spec["added_tokens"]}


def _halves(merge: str | list[str]) -> list[str]:
    """The two tokens of a merge in the vocabulary file."""
    return merge.split(" ") if isinstance(merge, str) else merge


class Vocabulary:
    """Tokens and merges of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as lines:
            spec = json.load(lines)
        self.bytes = token_bytes(path)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ids = {token: i for i, token in self.bytes.items() if i not in self.special.values()}

        # When two tokens merge, and from which two each merged token comes.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        names = spec["model"]["vocab"]
        for time, merge in enumerate(spec["model"]["merges"]):
            left, right = _halves(merge)
            self.merges[names[left], names[right]] = time
            self.parts[names[left + right]] = (names[left], names[right])

        # The same merges as arrays: pairs in order with their times, and the merged token of each time.
        pairs = np.array([(a << 32 | b, time) for (a, b), time in self.merges.items()], np.int64).reshape(-1, 2)
        self.pairs, self.times = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.merged = np.array([names["".join(_halves(merge))] for merge in spec["model"]["merges"]], np.int64)
        self.byte_ids = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], np.int64)

        # Lengths of the tokens that end in two given bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.stays_apart = lru_cache(1 << 17)(self._stays_apart)

        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # The library's own classes. Spelt out, those of the first 65,536 characters are looked up in a table.
        plain = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
        symbols = self._symbols()
        classes = {name: _class(c for c in regex.findall(rf"\p{{{name}}}", plain) if c not in symbols) for name in "LN"}
        self.split = re.compile(SPLIT.format(**classes, Z=_class(regex.findall(r"\s", plain))))
        self.rare = re.compile("[\U00010000-\U0010ffff]")
        self.split_rare = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", Z=r"\s"))
        self.rare_symbols = {ord(c): 0xFFFF for c in symbols}

    def _symbols(self) -> set[str]:
        """Letters and digits of newer Unicode versions, which the file's library takes for symbols."""
        from tokenizers.pre_tokenizers import ByteLevel

        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        # A symbol joins the exclamation mark before it, a letter or digit does not.
        return {word[1:] for start in range(0, len(known), 1000) for word in self._joined(split, known[start : start + 1000])}

    @staticmethod
    def _joined(split, characters: list[str]) -> Iterator[str]:
        text = " ".join("!" + c for c in characters)
        for _, (start, end) in split(text):
            word = text[start:end].strip()
            if len(word) > 1 and word[0] == "!":
                yield word

    def _stays_apart(self, a: int, b: int) -> bool:
        """Whether bytes encoded as ``a`` and ``b`` on their own keep the border between them.

        On either side of the border stands a part of the token, until it merges into a
        larger part. The border falls if two parts that meet there merge before that.
        """

        def at_border(token: int, side: int) -> Iterator[tuple[int, float]]:
            until = float("inf")
            while True:
                yield token, until
                if token not in self.parts:
                    return
                until = self.merges[self.parts[token]]
                token = self.parts[token][side]

        left, right = list(at_border(a, 1)), list(at_border(b, 0))
        for x, x_until in left:
            for y, y_until in right:
                time = self.merges.get((x, y))
                if time is not None and time < x_until and time <= y_until:
                    return False
        return True

    def _last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of ``word[:end]``, given those of all shorter prefixes. Only one fits."""
        longer = len(self.bytes[last[end - 1]]) + 1 if end > 1 else 1
        for length in (longer, *self.lengths.get(word[max(end - 2, 0) : end], (1,))):
            if length <= end:
                token = self.ids.get(word[end - length : end])
                if token is not None and (length == end or self.stays_apart(last[end - length], token)):
                    return token
        raise ValueError(f"the vocabulary lacks byte {word[end - 1]}")

    def _merge_times(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """When the tokens at these places merge with the next token of their word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pairs = tokens[at] << 32 | tokens[after]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        merge = (self.pairs[found] == pairs) & (owner[at] == owner[after]) & (after > at)
        return np.where(merge, self.times[found], NEVER)

    def encoded_short_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word as 32-bit integers."""
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        if (tokens < 0).any():
            raise ValueError("the vocabulary lacks a byte")
        owner = np.repeat(np.arange(len(words)), [*map(len, words)])
        times = self._merge_times(tokens, owner, np.arange(len(tokens))) if len(self.pairs) else np.full(len(tokens), NEVER)
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.repeat(np.minimum.reduceat(times, starts), np.diff(starts, append=len(tokens)))
            left = first < NEVER
            done.append((owner[~left], tokens[~left]))
            tokens, owner, times, first = tokens[left], owner[left], times[left], first[left]

            # Of equal pairs that overlap, every other one merges, from the left.
            at = np.flatnonzero(times == first)
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
            at = at[(order - run) % 2 == 0]
            tokens[at] = self.merged[times[at]]
            tokens, owner, times = (np.delete(x, at + 1) for x in (tokens, owner, times))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            times[changed] = self._merge_times(tokens, owner, changed)

        owner, tokens = map(np.concatenate, zip(*done, strict=True)) if done else (owner, tokens)
        ids = tokens[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return (ids[start:end] for start, end in zip([0, *ends], ends, strict=False))

    def encoded_long_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its ids, in the order of the trie."""
        path, last = b"", [-1]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last_token(word, end, last))
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.bytes[last[end]])
            yield word, ids[::-1]
            path = word

    def words(self, text: str) -> list[str]:
        """The words of a text; names of special tokens are words of their own."""
        if self.at_special and self.at_special.search(text):
            pieces = self.at_special.split(text)
            return [w for p in pieces for w in ([p] if p in self.special else self.words(p))]
        if text.isascii() or not self.rare.search(text):
            return self.split.findall(text)
        shape = text.translate(self.rare_symbols)
        return [text[m.start() : m.end()] for m in self.split_rare.finditer(shape)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the file ``path``, loaded once a process."""
    return Vocabulary(path)


#: Where a long text may be cut: no word goes on from a character into white space.
_CUT = regex.compile(r"(?<=\S)\s")


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART`` characters whose words are those of the text."""
    start = 0
    while len(text) - start > PART and (cut := _CUT.search(text, start + PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Encoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.known: dict[str, bytes] = {t: array("i", [i]).tobytes() for t, i in self.vocabulary.special.items()}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.__init__(self.vocabulary.path)
        new = {word.encode(): word for word in words.difference(self.known)}
        short = [word for word in new if len(word) <= SHORT]
        self.known.update(zip(map(new.pop, short), self.vocabulary.encoded_short_words(short), strict=True))
        for word, ids in self.vocabulary.encoded_long_words(new):
            self.known[new[word]] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers; names of special tokens become those tokens."""
        out, waiting, size = [b""] * len(texts), [], 0
        for i, text in enumerate(texts):
            for part in _parts(text):
                waiting.append((i, self.vocabulary.words(part)))
                size += len(part)
                if size > PART:
                    self._encode(waiting, out)
                    waiting, size = [], 0
        self._encode(waiting, out)
        return out

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as a list; a null text has none."""
        found = self.encode(texts.fill_null("").to_pylist())
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def _encode(self, waiting: list[tuple[int, list[str]]], out: list[bytes]) -> None:
        self._learn(set().union(*(words for _, words in waiting)))
        for i, words in waiting:
            out[i] += b"".join(map(self.known.__getitem__, words))


def _slices(batch: pa.Array) -> list[pa.Array]:
    """The batch in slices of at most ``ROWS`` rows, one at least."""
    return [batch.slice(start, ROWS) for start in range(0, len(batch), ROWS)] or [batch]


def token_ids(text: str | Column, tokenizer_file: str) -> Column:
    """The ids of each whole text as an array; a null or empty text has none.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, at the
    same path on all executors. The ids are those which that library gives without
    adding special tokens; their names, where a text holds them, are encoded as tokens.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_file)
        for batch in batches:
            yield pa.concat_arrays(map(encoder.encode_array, _slices(batch)))

    return encode(text)


class Decoder:
    """Decodes batches of ids."""

    def __init__(self, path: str):
        tokens = token_bytes(path)
        #: What each id stands for; the last one, nothing, is for ids outside the vocabulary.
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary())

    def decode_array(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; a null list has an empty text."""
        last = len(self.tokens) - 1
        flat = ids.flatten().fill_null(last).to_numpy(zero_copy_only=False)
        pieces = self.tokens.take(pa.array(np.where((flat < 0) | (flat > last), last, flat)))
        # The pieces lie one after another, so a text reaches from its first piece to that of the next text.
        _, starts, data = pieces.buffers()
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        borders = np.frombuffer(starts, np.int64)[: len(pieces) + 1][ends]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(borders), data])
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def decoded_text(ids: str | Column, tokenizer_file: str) -> Column:
    """The text of each array of ids; bytes that are no UTF-8 become U+FFFD, a null array an empty text.

    Ids outside the vocabulary and null ids stand for nothing.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer_file)
        for batch in batches:
            yield pa.concat_arrays(map(decoder.decode_array, _slices(batch)))

    return decode(ids)
