"""BPE encoding and decoding with batched numpy merge rounds.

The new words of a batch lie in one flat array of symbols.  Every round looks up
all neighbouring pairs at once, by binary search over the sorted keys of the
vocabulary's merges, and merges the lowest-ranked, leftmost pair of every word.
Words that have no pair left drop out.  Finished words are remembered, so a
text costs one lookup per word.  In very long words a round merges one pair of the vocabulary at all its
places instead, so their cost grows little faster than their length.

Files are in the JSON format of the tokenizers library, for vocabularies with an
end-of-word suffix whose text is normalised, lower-cased and split by a pattern.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LONG_WORD = 256
REMEMBERED_WORDS = 400_000
ROWS = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.same, self.different = set(map(chr, range(128))), set()
        spec = json.loads(spec)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.symbols = {i: s for s, i in (vocab | special).items()}
        pieces = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = regex.compile(pieces[0].replace(r"\s", r"\p{White_Space}"))
        # The same pattern for lower-case ASCII text, in which its character classes are short ranges.
        self.ascii_pattern = re.compile(pieces[0].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + self.suffix] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.made_by_rank = made
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], np.append(order, len(order)), made[order]
        self.decimal = {i: f"{i} " for i in self.symbols}
        self.spaced = {i: f"{s} " for i, s in self.symbols.items()}
        self.known: dict[str, tuple[str, str]] = {}

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word, all words together."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, ends = self.inner[data], np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        none = len(self.keys)
        pairs = np.full(len(ids), none, np.int64)  # place in ``keys`` of each symbol and its successor

        def look_up(at: np.ndarray) -> None:
            at = at[(at >= 0) & (at < len(ids) - 1)]
            keys = ids[at] << 32 | ids[at + 1]
            found = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            pairs[at] = np.where((self.keys[found] == keys) & (word[at] == word[at + 1]), found, none)

        look_up(np.arange(len(ids)))
        done_ids, done_words = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(self.ranks[pairs] * len(ids) + np.arange(len(ids)), starts)
            active = lowest < none * len(ids)
            left = lowest[active] % len(ids)
            ids[left] = self.made[pairs[left]]
            stays = np.repeat(active, np.diff(np.append(starts, len(ids))))
            done_ids.append(ids[~stays])
            done_words.append(word[~stays])
            stays[left + 1] = False
            ids, word, pairs = ids[stays], word[stays], pairs[stays]
            left = np.cumsum(stays)[left] - 1
            pairs[left] = none
            look_up(np.concatenate([left - 1, left]))
        word = np.concatenate(done_words)
        ids = np.concatenate(done_ids)[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def merge_long(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word, for long words.

        Pairs are taken in the order of their rank, each at all its places at once.  That gives the same
        tokens, because a merge only makes pairs of higher rank than its own.
        """
        ends = np.cumsum([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        n, none = len(data), len(self.keys)
        ids = np.append(self.inner[data], -1)  # place n stands for the edge of a word
        ids[ends - 1] = self.last[data[ends - 1]]
        after, before = np.append(np.arange(1, n + 1), n), np.append(np.arange(-1, n - 1), n)
        after[ends - 1] = before[np.append(0, ends[:-1])] = n
        ranks, gone = np.full(n + 1, none), np.zeros(n + 1, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def look_up(at: np.ndarray) -> None:
            keys = ids[at] << 32 | ids[after[at]]
            found = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            ranks[at] = np.where((self.keys[found] == keys) & (after[at] < n), self.ranks[found], none)
            at = at[ranks[at] < none]
            at = at[np.argsort(ranks[at], kind="stable")]
            for part in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1) if len(at) else ():
                rank = int(ranks[part[0]])
                if rank not in waiting:
                    heappush(heap, rank)
                waiting.setdefault(rank, []).append(part)

        look_up(np.arange(n))
        while heap:
            rank = heappop(heap)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            # Of places that overlap, as in a run of one letter, every other one counts.
            place = np.arange(len(at))
            begins = np.append(True, after[at[:-1]] != at[1:])[:len(at)]
            at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            right = after[at]
            ids[at], gone[right], ranks[right] = self.made_by_rank[rank], True, none
            after[at] = after[right]
            before[after[at]] = at
            left = before[at]
            look_up(np.unique(np.concatenate([at, left[left < n]])))
        return [ids[a:b][~gone[a:b]].tolist() for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def own_words(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_pattern.findall(text.lower())
        # Lower-casing letter by letter: no special form for a final sigma.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def library_words(self, text: str) -> list[str]:
        text = self.library.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def agreed(self, text: str) -> bool:
        """Whether each character, tried when it first occurs, means the same here as in the tokenizers library.

        The two may know letters of different Unicode versions.
        """
        for new in set(text).difference(self.same, self.different):
            equal = all(self.own_words(p) == self.library_words(p) for p in (new, f"a{new}a", f"1{new}1", f"!{new}!"))
            (self.same if equal else self.different).add(new)
        return self.different.isdisjoint(text)

    def words(self, text: str) -> list[str]:
        """The words of a text after normalisation; the strings of special tokens stay whole."""
        if self.marks and self.marks.search(text):
            return [w for i, part in enumerate(self.marks.split(text)) for w in ([part] if i % 2 else self.words(part))]
        return self.own_words(text) if text.isascii() or self.agreed(text) else self.library_words(text)

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words not met before, in one batch."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set(words).difference(self.known)
        for mark in new.intersection(self.special):
            self.known[mark] = self._entry([self.special[mark]])
        new = {w: w.encode() for w in new.difference(self.special)}
        long = {w: b for w, b in new.items() if len(b) > LONG_WORD}
        for merge, some in ((self.merge_long, long), (self.merge, {w: b for w, b in new.items() if w not in long})):
            if some:
                self.known.update(zip(some, map(self._entry, merge(list(some.values()))), strict=True))

    def _entry(self, ids: list[int]) -> tuple[str, str]:
        """Decimal ids and token strings, each followed by a space."""
        return "".join([self.decimal[i] for i in ids]), "".join([self.spaced[i] for i in ids])

    def encoded(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text, its decimal ids and its token strings, both joined by one space."""
        split = [self.words(text) for text in texts]
        self.learn(chain.from_iterable(split))
        for words in split:
            found = [self.known[w] for w in words]
            yield "".join([f[0] for f in found])[:-1], "".join([f[1] for f in found])[:-1]

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by one space, special tokens included."""
        return " ".join([self.symbols[i] for i in ids])

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, _ in self.encoded([text]) for i in ids.split()]


def encode_documents(docs: DataFrame, spec: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    ``spec`` is the content of the tokenizer file.  Returns doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by a space), decoded_sha256 (of the decoded
    text) and, if wanted, the ids themselves.  A null text is an empty one: no tokens.
    """
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    schema = pa.schema([*fields, ("ids", pa.list_(pa.int32()))] if with_ids else fields)
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(spec)
        for batch in stream:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = []
                for ids, tokens in bpe.encoded([text or "" for text in part.column(1).to_pylist()]):
                    row = [ids.count(" ") + 1 if ids else 0, *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, tokens))]
                    rows.append(row + [np.array(ids.split(), np.int32)] * with_ids)
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ddl)
