"""Token ids of texts by a public tokenizer file."""

from __future__ import annotations

import re
import sys
import types
from array import array
from itertools import islice

import numpy as np

_PIECE = re.compile(r"\s*\S+|\s+")
MARK = "\x01"
_CONTROLS = (MARK, "\x1c", "\x1d", "\x1e", "\x1f")
# How the two vocabularies split text of Latin letters before they merge bytes.
# Some capitals before U+0250 have their small letters beyond it.
_LATIN = "A-Za-zÀ-ÖØ-öø-ʯⱥⱦ"
_IS_LATIN = re.compile(rf"[\x00-\x7f{_LATIN}]*").fullmatch
_SUFFIX = "'(?:s|t|re|ve|m|ll|d)"
_WORD_RUNS = re.compile(rf"{_SUFFIX}|[{_LATIN}]+|[0-9]|[^\s{_LATIN}0-9]+")
_BYTE_RUNS = re.compile(rf"{_SUFFIX}| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")
# Both write unprintable bytes as the letters from U+0100 on, in order.
_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# Texts that vocabularies with other split rules encode otherwise.
PROBES = (
    "It's WE'LL don't 12345 x2y3  a   b\n\n c!\n\n(d) e_f --g\t h ", " Ünïted ÀÉÎ naïve ŁÓDŹ ǅ Ⱥ ß",
    "a\r\n\r\n b,c;  “d”… 中文字 한국어 русский ½ ² é\u0301 e\u0301", "HelloWorld camelCase's $100,000.00 http://x.y/z?q=1#2", "   ", "\n",
)
MEMO_PIECES = 1_500_000  # about 300 MB a worker


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Encodes whole texts with the tokenizers library, as little-endian
    unsigned 32-bit ids, and remembers the ids of pieces.

    Two kinds of vocabulary (byte-level, and words with lower case) split a text before white space that follows other characters, so the ids of a
    text are those of its pieces in order.  Where the tokenizer drops white
    space, so do the pieces.  Texts that hold a special token, or a control
    character that marks pieces or that only some libraries count as white
    space, are encoded in one go.  So are all texts if the tokenizer splits in
    another way, which a few probes show at the start.
    """

    def __init__(self, path: str, memo_pieces: int = MEMO_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = [*specials, *_CONTROLS]
        spaces = " \n\x85\xa0\u1680\u2003\u2028\u202f\u3000"
        drops_spaces = not self.tokenizer.encode(spaces, add_special_tokens=False).ids
        self.split = str.split if drops_spaces else _PIECE.findall
        self.runs = (lambda piece: _WORD_RUNS.findall(piece.lower())) if drops_spaces else _BYTE_RUNS.findall
        self.merge = self.tokenizer.model.tokenize
        self.mark = next(reversed(self.tokenizer.encode(MARK, add_special_tokens=False).ids), None)
        self.memo: dict[str, bytes] = {}
        self.memo_pieces = memo_pieces
        self.by_pieces = True
        self.by_pieces = all(self.encode(text) == self._encode_whole(text) for text in PROBES)

    def _encode_whole(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_pieces or any(s in text for s in self.uncut):
            return self._encode_whole(text)
        pieces = self.split(text)
        new = list(set(pieces).difference(self.memo))
        if new:
            if len(self.memo) > self.memo_pieces:
                # Frequent pieces come early in any corpus, so the older half stays.
                self.memo = dict(islice(self.memo.items(), self.memo_pieces // 2))
                new = list(set(pieces).difference(self.memo))
            self._learn([p for p in new if not self._learn_latin(p)])
        memo = self.memo
        return b"".join([memo[p] for p in pieces])

    def _learn_latin(self, piece: str) -> bool:
        if not _IS_LATIN(piece):
            return False
        found = []
        for run in self.runs(piece):
            if run not in self.memo:
                letters = run.encode().decode("latin-1").translate(_LETTERS)
                self.memo[run] = array("I", [token.id for token in self.merge(letters)]).tobytes()
            found.append(self.memo[run])
        self.memo[piece] = b"".join(found)
        return True

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        if self.split is str.split:  # one text with a mark between pieces is fastest
            found = self.tokenizer.encode_batch_fast([f" {MARK} ".join([*pieces, ""])], add_special_tokens=False)[0]
            ends = np.flatnonzero(np.array(found.ids) == self.mark)
            starts = np.append(0, ends[:-1] + 1)
        else:
            found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(pieces)), side="right")
            starts = np.append(0, ends[:-1])
        ids = _bytes(found.ids)
        for piece, start, end in zip(pieces, (4 * starts).tolist(), (4 * ends).tolist()):
            self.memo[piece] = ids[start:end]


def encoder(path: str, memo_pieces: int = MEMO_PIECES) -> Encoder:
    """The encoder of a tokenizer file, kept for all tasks of a worker process.

    It is kept in a module of its own, because the functions of this package
    reach the workers anew with every task.
    """
    kept = sys.modules.setdefault("_kept_encoders", types.ModuleType("_kept_encoders")).__dict__
    if (path, memo_pieces) not in kept:
        kept[path, memo_pieces] = Encoder(path, memo_pieces)
    return kept[path, memo_pieces]
