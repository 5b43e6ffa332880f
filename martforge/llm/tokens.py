"""Byte-pair encoding as a streaming transducer, and its incremental decoding.

A merge list fixes, for every prefix of a word, the last token of the prefix's
encoding: the one token that ends there and stays apart from the last token
before it.  Reading symbols from left to right, the encoder keeps that token
for each place in its lookahead, the length of the longest token.  All later
tokens start in there, so what the chains of tokens behind every place in the
lookahead have in common is stable and is emitted.  Memory depends on the merge
list, not on the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Encodings, and pairs of tokens, that a task remembers at most.
REMEMBERED_TEXTS = 500_000
REMEMBERED_PAIRS = 600_000
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeList:
    """Which tokens can follow each other, from the order of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        self.ids, self.word_end = vocabulary, word_end
        self.rank = {tuple(m): k for k, m in enumerate(merges)}
        self.parts = {}
        for pair in self.rank:
            self.parts.setdefault(pair[0] + pair[1], pair)
        self.tokens = {t for t in vocabulary if t in self.parts or len(t.removesuffix(word_end) or t) == 1}
        self.lookahead = max(len(t.removesuffix(word_end)) for t in self.tokens)
        self.sizes_of: dict[str, set[int]] = {}
        for token in self.tokens:
            symbols = token.removesuffix(word_end) or token
            self.sizes_of.setdefault(symbols[-3:] + token[len(symbols):], set()).add(len(symbols))
        self.sizes: dict[str, list[int]] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.known: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one end of ``token`` while it is built, and when each is used up."""
        if (token, side) not in self.edges:
            found, used, part = [], _NEVER, token
            while True:
                found.append((part, used))
                if part not in self.parts:
                    break
                used = self.rank[self.parts[part]]
                part = self.parts[part][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right`` first."""
        if (found := self.known.get((left, right))) is None:
            if len(self.known) >= REMEMBERED_PAIRS:
                self.known.clear()
            found = self.known[left, right] = self._apart(left, right)
        return found

    def _apart(self, left: str, right: str) -> bool:
        rank = self.rank
        for a, a_used in self.edge(left, 1):
            for b, b_used in self.edge(right, 0):
                at = rank.get((a, b), _NEVER)
                if at < a_used and at <= b_used and at < _NEVER:
                    return False
        return True

    def _sizes(self, ending: str, mark: str) -> list[int]:
        """Sizes of the tokens that can stand at the end of up to three symbols, the largest first."""
        found = set().union(*(self.sizes_of.get(ending[k:] + mark, ()) for k in range(len(ending))))
        self.sizes[ending + mark] = sorted(found, reverse=True)
        return self.sizes[ending + mark]

    def encode(self, word: str) -> Iterator[str]:
        """The tokens of one word, each as soon as it is stable."""
        # The last token of each beginning of the word that is still in view.
        last: dict[int, tuple[str, int]] = {0: ("", 0)}
        emitted, tokens, known, sizes = 0, self.tokens, self.known, self.sizes.get
        for end in range(1, len(word) + 1):
            mark = self.word_end if end == len(word) else ""
            ending = word[end - 3:end] if end > 3 else word[:end]
            for size in sizes(ending + mark) or self._sizes(ending, mark):
                start = end - size
                token = word[start:end] + mark if start >= 0 else ""
                if token in tokens and (start == 0 or known.get((last[start][0], token)) or
                                        self.apart(last[start][0], token)):
                    last[end] = token, start
                    break
            else:
                raise ValueError(f"no token ends at {word[:end]!r}")
            if end - emitted >= 8 * self.lookahead and end < len(word):
                places = {*range(end - self.lookahead + 1, end + 1)}
                while len(places) > 1:
                    latest = max(places)
                    places.remove(latest)
                    places.add(max(emitted, last[latest][1]))
                stable = places.pop()
                yield from self._between(last, emitted, stable)
                for place in range(emitted, stable):
                    last.pop(place, None)
                emitted = stable
        yield from self._between(last, emitted, len(word))

    @staticmethod
    def _between(last: dict[int, tuple[str, int]], start: int, end: int) -> list[str]:
        out = []
        while end > start:
            token, end = last[end]
            out.append(token)
        return out[::-1]


class Tokenizer:
    """Encodes and decodes texts by a tokenizer description in JSON.

    Supports BPE models over bytes with an optional word end, the normalizers
    NFC, Lowercase and Replace, and one Split by pattern.
    """

    def __init__(self, description: str):
        described = json.loads(description)
        model = described["model"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.merges = MergeList(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.text_of = {i: t for t, i in (model["vocab"] | special).items()}
        self.special = special
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        steps = described["normalizer"]
        self.steps = [(n["type"], regex.compile(n["pattern"]["Regex"]) if "pattern" in n else None, n.get("content"))
                      for n in (steps or {}).get("normalizers", [steps] if steps else [])]
        split = described["pre_tokenizer"]
        parts = split.get("pretokenizers", [split])
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split"))
        self.joined = described["decoder"] is None
        self.symbols = byte_symbols()
        self.number_of = {i: str(i) for i in self.text_of}
        self.bytes_of = {c: b for b, c in enumerate(self.symbols)}
        # Where no word holds a space, what stands between spaces is encoded, and remembered, by itself.
        self.spaced = not any(" " in w for w in self.words.findall("a b 1 ! 's  c  \n . "))
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def normalized(self, text: str) -> str:
        for kind, pattern, content in self.steps:
            if kind == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif kind == "Replace":
                text = pattern.sub(content, text)
            elif kind == "Lowercase":
                # Each character by itself: no special form for a sigma that ends a word.
                text = "σ".join(part.lower() for part in text.split("Σ"))
            else:
                raise ValueError(f"unknown normalizer {kind}")
        return text

    def _encoded(self, text: str) -> tuple[int, ...]:
        """The ids of a text without special tokens; those of short texts and of their words are remembered."""
        if (ids := self.older.get(text)) is None:
            found = self.words.findall(self.normalized(text))
            if found == [text]:
                return self._remember(text, self.known_words.get(text) or self._word(text))
            ids = tuple(chain.from_iterable(self.known_words.get(w) or self._word(w) for w in found))
        return self._remember(text, ids)

    def _word(self, word: str) -> tuple[int, ...]:
        plain = word.isascii() and word.isprintable() and " " not in word
        symbols = word if plain else "".join(self.symbols[b] for b in word.encode())
        ids = tuple(map(self.merges.ids.__getitem__, self.merges.encode(symbols)))
        if len(word) < 100:
            if len(self.known_words) >= REMEMBERED_TEXTS:
                self.known_words.clear()
            self.known_words[word] = ids
        return ids

    def _remember(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(text) < 100:
            if len(self.known) >= REMEMBERED_TEXTS:
                self.older, self.known = self.known, {}
            self.known[text] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known.get
        for part in self.splitter.split(text) if any(s in text for s in self.special) else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in part.replace("\n", " ").split(" ") if self.spaced else [part]:
                if (ids := known(piece)) is None:
                    ids = self._encoded(piece)
                    known = self.known.get
                out += ids
        return out

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text piece by piece.

        A description without decoder puts a space between tokens.  Otherwise
        tokens are bytes, and a character comes out with its last byte.
        """
        texts = map(self.text_of.__getitem__, ids)
        if self.joined:
            yield " ".join(texts)
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in texts:
            yield state.decode(bytes(self.bytes_of[c] for c in token) if token not in self.special else token.encode())
        yield state.decode(b"", True)


def encode_and_decode(docs: DataFrame, description: str, with_tokens: bool = False) -> DataFrame:
    """Tokenizes each text and turns the tokens back into text.

    ``description`` is the content of a tokenizer's JSON file.  Returns per row
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256``; ``with_tokens`` adds ``ids`` and ``decoded``
    themselves.  A NULL text counts as empty; other columns are not read;
    repeated rows give repeated results; an empty table gives an empty result.
    Characters newer than the Unicode version of the ``regex`` package may be
    split differently than by other implementations.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = []
                for text in part["text"]:
                    ids = tokenizer.encode(text.as_py() or "")
                    decoded = "".join(tokenizer.decode(ids))
                    numbers = " ".join(map(tokenizer.number_of.__getitem__, ids))
                    rows.append((len(ids), sha(numbers), sha(decoded), *((ids, decoded) if with_tokens else ())))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][:4 + 2 * with_tokens])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>, decoded string" * with_tokens)
