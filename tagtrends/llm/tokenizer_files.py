"""Byte-level byte-pair tokenizers stored as tokenizer JSON files.

The file is read once where the job starts and broadcast: its size is fixed by
the vocabulary.  Texts are cut into pieces as the file's byte-level
pre-tokenizer does, and what a piece gives is remembered within a task, since
words repeat.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

import regex

# The split pattern of byte-level pre-tokenizers.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 400_000


class Tokenizer(NamedTuple):
    tokens: dict[bytes, int]                    # without special tokens
    merges: dict[tuple[int, int], tuple[int, int]]  # pair -> (rank, merged token)
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for bytes."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE file; other kinds are refused, since their texts
    are prepared in other ways."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, before = file["model"], file.get("pre_tokenizer") or {}
    if (model["type"], before.get("type"), before.get("add_prefix_space"), file.get("normalizer")) != (
            "BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    vocab = model["vocab"]
    tokens = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
    return Tokenizer(tokens, merges, special)


class PieceReader:
    """What texts give under a tokenizer, put together from their pieces.

    ``encode`` maps a collection of new pieces (UTF-8) to their values, and
    ``join`` combines values: ``sum`` for counts, ``b"".join`` for ids.  A piece
    ends before every single space, so texts are cut at spaces first and only
    stretches not seen before meet the pattern.
    """

    def __init__(self, encode: Callable[[Iterable[bytes]], dict[bytes, object]], join: Callable,
                 special: dict[str, object]):
        self.encode, self.join, self.special = encode, join, special
        self.borders = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.stretches: dict[str, object] = {}
        self.pieces: dict[str, object] = {}

    def read(self, texts: list[str]) -> list:
        """One value per text."""
        cut = [["", *t.replace(" ", "\0 ").split("\0")] if "\0" not in t else [" "] for t in texts]
        if len(self.stretches) > REMEMBERED:
            self.stretches.clear()
        self.learn_stretches(set().union(*cut) - self.stretches.keys())
        values = []
        for text, stretches in zip(texts, cut):
            found = list(map(self.stretches.__getitem__, stretches))
            if None in found or any(s in text for s in self.special):
                values.append(self.read_piecewise(text))
            else:
                values.append(self.join(found))
        return values

    def learn_stretches(self, new: set[str]) -> None:
        """A stretch that starts with two white-space characters, or is a lone
        space, may belong to a longer run of white space: it gets no value.  Letters
        alone, with or without a space before them, are one piece."""
        words = {s for s in new if s[1:].isalpha() and (s[0] == " " or s[0].isalpha())}
        rest = new - words
        parts = {s: PIECES.findall(s) for s in rest if s[:1] != " " or len(s) > 1 and not s[1].isspace()}
        self.learn_pieces(words.union(*parts.values()))
        known, join = self.pieces, self.join
        self.stretches.update((s, known[s]) for s in words)
        for s in rest:
            self.stretches[s] = join([known[p] for p in parts[s]]) if s in parts else None

    def learn_pieces(self, wanted: set[str]) -> None:
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = {p.encode(): p for p in wanted - self.pieces.keys()}
        self.pieces.update((new[b], value) for b, value in self.encode(new).items())

    def read_piecewise(self, text: str):
        """For texts with special tokens or runs of white space."""
        parts = self.borders.split(text) if self.borders else [text]
        cut = [[p] if p in self.special else PIECES.findall(p) for p in parts]
        self.learn_pieces({p for part, ps in zip(parts, cut) if part not in self.special for p in ps})
        return self.join([self.special[part] if part in self.special else self.pieces[p]
                          for part, ps in zip(parts, cut) for p in ps])


class SharedReader:
    """A reader to broadcast.  Every Python worker makes it at its first text and
    keeps it, so later tasks in that worker start with the words already learned."""

    def __init__(self, make: Callable[[Tokenizer], PieceReader], tokenizer: Tokenizer):
        self.make, self.tokenizer = make, tokenizer

    @cached_property
    def reader(self) -> PieceReader:
        return self.make(self.tokenizer)
