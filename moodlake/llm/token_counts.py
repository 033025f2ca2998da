"""Token counts of documents for a byte-level BPE vocabulary, merged with arrays instead of text by text.

A batch's distinct pre-tokens are held end to end in one symbol array. Each
round finds, for every pre-token, the pair of neighbours that the vocabulary
merges first, and merges that pair wherever it stands in all pre-tokens at
once. What is left when no pair can be merged are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlake.llm.common import read_documents
from moodlake.session import ship_package

#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, symbols, white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No pre-token goes on from anything else into white space, so a text can be cut there.
CUT = regex.compile(r"(?<=\S)(?=\s)")
CUT_CHARS = 1_000_000
CACHED_PIECES = 400_000
CACHED_CHARS = 64
NEVER = np.int64(2**62)


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, all others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: ``pairs`` (left * size + right, sorted) with their ``ranks``, and what they become.

    ``joined[a, b]`` tells whether any token holds byte ``b`` right after byte ``a``.
    """

    size: int
    bytes_to_id: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    joined: np.ndarray
    specials: tuple[str, ...]
    source: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file; raises ValueError if it does anything but plain byte-level BPE."""
        with open(path, encoding="utf-8") as f:
            source = f.read()
        data = json.loads(source)
        model, cutter, added = data["model"], data["pre_tokenizer"] or {}, data["added_tokens"]
        plain = (model.get("type", "BPE") == "BPE" and not data["normalizer"] and cutter.get("type") == "ByteLevel"
                 and not cutter["add_prefix_space"] and cutter.get("use_regex", True)
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "ignore_merges", "byte_fallback"))
                 and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        size = max(ids.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        symbols = _byte_symbols()
        byte = {c: b for b, c in enumerate(symbols)}
        joined = np.zeros((256, 256), bool)
        for a, b in merges:
            joined[byte[a[-1]], byte[b[0]]] = True
        return cls(size, np.array([ids[c] for c in symbols], np.int64), pairs[order],
                   order.astype(np.int64), np.array([ids[a + b] for a, b in merges], np.int64), joined,
                   tuple(t["content"] for t in added), source)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair is merged (lower is earlier); ``NEVER`` for pairs that are not."""
        if not len(self.pairs):
            return np.full(len(left), NEVER)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER)


def count_symbols(pieces: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The number of tokens in each pre-token.

    A pre-token is cut beforehand wherever no token can reach across, so that
    even one of a million letters takes few rounds.
    """
    if not pieces:
        return np.zeros(0, np.int64)
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0, *map(len, pieces[:-1])])
    apart = np.append(True, ~vocabulary.joined[raw[:-1], raw[1:]])
    apart[begins] = True
    owner = np.cumsum(apart) - 1
    counts = np.ones(owner[-1] + 1, np.int64)
    symbols = vocabulary.bytes_to_id[raw]
    ranks = np.full(len(symbols), NEVER)  # of the pair that begins at each symbol

    def look_up(at: np.ndarray) -> None:
        at = at[(at >= 0) & (at < len(symbols))]
        inside = at[at + 1 < len(symbols)]
        inside = inside[owner[inside] == owner[inside + 1]]
        ranks[at] = NEVER
        ranks[inside] = vocabulary.rank(symbols[inside], symbols[inside + 1])

    look_up(np.arange(len(symbols)))
    while len(symbols):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.minimum.reduceat(ranks, first)
        sizes = np.diff(first, append=len(owner))
        counts[owner[first]] = sizes
        lowest = np.repeat(lowest, sizes)
        open_ = lowest < NEVER
        symbols, owner, ranks, lowest = symbols[open_], owner[open_], ranks[open_], lowest[open_]
        at = np.flatnonzero(ranks == lowest)
        if not len(at):
            break
        # Of overlapping pairs (three equal symbols and more) every second one is merged, from the left.
        runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        symbols[at] = vocabulary.merged[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # where the merged symbols stand once the others have gone
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        look_up(np.concatenate((at - 1, at)))
    return np.add.reduceat(counts, np.cumsum(apart)[begins] - 1)


class TokenCounter:
    """Counts the tokens of texts, remembering a bounded number of short pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self._cutter = None

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Characters that are newer than Python's tables: only the library itself knows how it classes them.
            if self._cutter is None:
                self._cutter = Tokenizer.from_str(self.vocabulary.source).pre_tokenizer
            return [text[a:b] for _, (a, b) in self._cutter.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of about a million characters that no pre-token crosses."""
        at = 0
        while len(text) - at > CUT_CHARS:
            cut = CUT.search(text, at + CUT_CHARS)
            if not cut:
                break
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; a null text has none."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(texts):
            spans = self.special.split(text or "") if self.special else [text or ""]
            totals[i] += len(spans) - 1
            for span in spans:
                for part in self._parts(span):
                    waiting.append((i, self._pieces(part)))
                    chars += len(part)
                    if chars > 2 * CUT_CHARS:
                        self._settle(waiting, totals)
                        waiting, chars = [], 0
        self._settle(waiting, totals)
        return totals

    def _settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        new = list(set().union(*(pieces for _, pieces in waiting)) - self.known.keys())
        counts = count_symbols([p.encode() for p in new], self.vocabulary).tolist()
        self.known.update(zip(new, counts))
        for i, pieces in waiting:
            totals[i] += sum(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > CACHED_CHARS:
                del self.known[piece]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``documents``.

    Tokens are those that the ``tokenizers`` library finds with ``tokenizer_file``
    (a byte-level BPE vocabulary in its JSON format, read on the driver alone),
    without tokens added at the ends; a special token written out in a text
    counts as one. Null and empty texts have no tokens. Repeated rows are each
    counted, and other columns are ignored. Texts are worked through in parts,
    so a very long one needs no more memory than its own size and a few parts.
    """
    ship_package(documents.sparkSession)
    vocabulary = Vocabulary.read(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            totals = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence of ``limit`` tokens.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
