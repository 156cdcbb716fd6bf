"""BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can be the last of its encoding: a token
that ends there and is compatible with the last token of the prefix before it. An
Aho-Corasick automaton (suffix links over the vocabulary) lists the tokens that end at
each place; compatibility of two tokens follows from the merges that touch their common
border. Back-pointers from the whole word give the ids that the merges would produce.

The distinct new words of a block of texts are encoded together, one prefix length after
the other, and kept for later blocks in a bounded table. Null and empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reglink.llm.batches import mixed, text_blocks
from reglink.runtime import spread

# Stands for the end-of-word mark inside the automaton, as a single character.
WORD_END = "\ue000"
SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
BLOCK_BYTES, CHARS_TOGETHER, PAIRS_HELD = 2 << 20, 1 << 17, 1 << 20
# Encoded chunks kept for later blocks of texts; long ones seldom come again.
CHUNKS_HELD, LONG_CHUNK = 1 << 18, 64
NEVER = 1 << 60


class WordBpe:
    """A word-level BPE vocabulary with end-of-word marks, read from its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self.ids | self.special).items()}
        self.strings = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = self.ids[left], self.ids[right]
            self.merge_rank[a, b] = rank
            self.parts[self.ids[left + right]] = (rank, a, b)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self._reachable(i):
                key = token.removesuffix(self.suffix) + WORD_END if token.endswith(self.suffix) else token
                self.automaton.add_word(key, i << 8 | len(key))
        self.automaton.make_automaton()
        self.met, self.met_fits = np.full(PAIRS_HELD, -1, np.int64), np.zeros(PAIRS_HELD, bool)
        self._forget()

    def _border(self, token: int, side: int, until: int) -> list[tuple[int, int, int]]:
        """Pieces of a token that touch one of its ends: (piece, made at, absorbed at)."""
        pieces = []
        while token in self.parts:
            rank, *halves = self.parts[token]
            pieces.append((token, rank, until))
            token, until = halves[side], rank
        return [*pieces, (token, -1, until)]

    def _compatible(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge across the border happens before both tokens are complete.

        Of merges of one rank the leftmost comes first, so a merge inside the left token
        wins over one across the border, and that one over one inside the right token.
        """
        for a, a_made, a_gone in self._border(left, 1, until):
            for b, b_made, b_gone in self._border(right, 0, until):
                if max(a_made, b_made) < min(a_gone, b_gone) or a_made == b_made:
                    rank = self.merge_rank.get((a, b), NEVER)
                    if rank < a_gone and (rank < b_gone or rank == b_gone != until):
                        return False
        return True

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own characters gives the token."""
        if token not in self.parts:
            return True
        rank, a, b = self.parts[token]
        return self._compatible(a, b, rank) and self._reachable(a) and self._reachable(b)

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compatibility of many pairs; those met before are looked up."""
        pairs = left.astype(np.int64) << 20 | right
        slots = mixed(pairs.view(np.uint64)) % len(self.met)
        fits, new = self.met_fits[slots], np.flatnonzero(self.met[slots] != pairs)
        if len(new):
            distinct, at = np.unique(pairs[new], return_inverse=True)
            fits[new] = np.array([self._compatible(p >> 20, p & 0xFFFFF) for p in distinct.tolist()], bool)[at]
            self.met[slots[new]], self.met_fits[slots[new]] = pairs[new], fits[new]
        return fits

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and the number of each word's tokens.

        The words advance together: first every prefix of one character gets its last
        token, then every prefix of two, and so on.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        begin_of = np.repeat(ends - lengths, lengths)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(WORD_END.join(words) + WORD_END)), np.int64).reshape(-1, 2)
        begin, prefix = begin_of[found[:, 0]], found[:, 0] + 1 - begin_of[found[:, 0]]
        order = np.argsort(prefix, kind="stable")
        end, token, begin = found[order, 0] + 1, found[order, 1] >> 8, begin[order]
        start = end - (found[order, 1] & 255)
        last, back = np.full(ends[-1] + 1, -1, np.int32), np.zeros(ends[-1] + 1, np.int64)
        bounds = np.flatnonzero(np.diff(prefix[order], prepend=0, append=1 << 60))
        for a, b in zip(bounds[:-1], bounds[1:]):
            first, before = start[a:b] == begin[a:b], last[start[a:b]]
            fits, open_ = first.copy(), np.flatnonzero(~first & (before >= 0))
            fits[open_] = self._fits(before[open_], token[a:b][open_])
            chosen = a + np.flatnonzero(fits)
            last[end[chosen]], back[end[chosen]] = token[chosen], start[chosen]
        used, at, begin = np.zeros(ends[-1] + 1, bool), ends, ends - lengths
        while len(at):
            used[at] = True
            at = back[at]
            inside = at > begin
            at, begin = at[inside], begin[inside]
        places = np.flatnonzero(used)
        return last[places], np.diff(np.searchsorted(places, ends, side="right"), prepend=0)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without white space, which no word crosses, and the number of each one's tokens."""
        plain = np.array([bool(c) and c not in self.special for c in chunks], bool)
        counts = np.array([c in self.special for c in chunks], np.int64)
        ids = np.array([self.special[c] for c in chunks if c in self.special], np.int32)
        if not plain.any():
            return ids, counts
        text = self.normalizer.normalize_str(" ".join(c for c, p in zip(chunks, plain) if p))
        pieces = self.pre_tokenizer.pre_tokenize_str(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        chunk = np.flatnonzero(plain)[np.searchsorted(spaces, np.fromiter((place[0] for _, place in pieces), np.int64, len(pieces)))]
        words = pa.array([word for word, _ in pieces], pa.string()).dictionary_encode()
        tokens, sizes = self._encode_words(words.dictionary.to_pylist())
        word = words.indices.to_numpy()
        found = tokens[ranges((np.cumsum(sizes) - sizes)[word], sizes[word])]
        found_in = np.repeat(chunk, sizes[word])
        order = np.argsort(np.concatenate([np.flatnonzero(counts), found_in]), kind="stable")
        return np.concatenate([ids, found])[order], counts + np.bincount(found_in, minlength=len(chunks))

    def _tokens_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each chunk start in ``held``, and how many there are; new chunks are encoded together."""
        if len(self.places) > CHUNKS_HELD or len(self.held) > 8 * CHUNKS_HELD:
            self._forget()
        new = [c for c in chunks if c not in self.places]
        total = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        for part in np.split(np.array(new, object), np.flatnonzero(np.diff(total // CHARS_TOGETHER)) + 1) if new else []:
            ids, sizes = self._encode_chunks(part.tolist())
            self.places.update(zip(part, range(len(self.sizes), len(self.sizes) + len(part))))
            self.starts = np.concatenate([self.starts, len(self.held) + np.cumsum(sizes) - sizes])
            self.held, self.sizes = np.concatenate([self.held, ids]), np.concatenate([self.sizes, sizes])
        place = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))
        for chunk in new:
            if len(chunk) > LONG_CHUNK:
                del self.places[chunk]
        return self.starts[place], self.sizes[place]

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.held, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; the special tokens' strings inside a text become those tokens."""
        texts = pc.fill_null(texts, "")
        if self.special:
            texts = pc.replace_substring_regex(texts, "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", r" \1 ")
        parts = pc.split_pattern_regex(texts, SPACE)
        chunks = parts.flatten().dictionary_encode()
        starts, sizes = self._tokens_of(chunks.dictionary.to_pylist())
        chunk = chunks.indices.to_numpy()
        ids = self.held[ranges(starts[chunk], sizes[chunk])]
        before = np.concatenate([[0], np.cumsum(sizes[chunk])])
        offsets = parts.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(before[offsets - offsets[0]], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' strings, joined by spaces: the vocabulary defines no other decoder."""
        return joined(ids, self.strings)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    numbers = np.repeat((starts - (np.cumsum(sizes) - sizes)).astype(np.int32), sizes)
    numbers += np.arange(len(numbers), dtype=np.int32)
    return numbers


def joined(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """Each list's ``strings``, joined by spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), " ")


@lru_cache(2)
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` for each row of ``docs(doc_id, text)``."""
    return _encoded(docs, tokenizer_file, "doc_id long, ids array<int>, decoded string", lambda ids, texts: [ids, texts])


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of ids and decoded text."""
    def sha256(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t).hexdigest() for t in texts.cast(pa.binary()).to_pylist()], pa.string())

    def digest(ids: pa.ListArray, texts: pa.Array) -> list[pa.Array]:
        numbers = pa.array(map(str, range(pc.max(ids.values).as_py() + 1 if len(ids.values) else 0)), pa.string())
        return [ids.value_lengths().cast(pa.int64()), sha256(joined(ids, numbers)), sha256(texts)]

    return _encoded(docs, tokenizer_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(docs: DataFrame, tokenizer_file: str, schema: str, result) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            ids = bpe.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *result(ids, bpe.decode(ids))], names)

    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(run, schema)
