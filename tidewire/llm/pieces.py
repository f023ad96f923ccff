"""Exact encoding and decoding with SentencePiece BPE models.

A sequence of pieces is the encoding of a text exactly if every two
neighbours are: merging the characters of both anew must give the same two
pieces.  The encoder therefore walks through the text taking the longest piece
that fits its neighbour, goes back when none does, and keeps a bitfield of
positions from which no encoding can go on.  An Aho-Corasick automaton finds
all pieces in one pass.

Texts are cut where no piece of the vocabulary can reach across, mostly before
spaces, so that frequent words are encoded once and looked up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame

from tidewire.llm.common import TEXTS_AT_ONCE, map_rows

SPACE = "▁"  # stands for a space in pieces
# Each worker process has a memory of its own: about 100 MB when it is full.
MAX_REMEMBERED = 200_000
LONGEST_REMEMBERED = 60


class PieceCodec:
    """Encodes and decodes texts like the model's own library.

    For BPE models with byte pieces, without a normalisation table, that put a
    space in front of a text and keep white space as it is.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.encode("  Ａ  ", out_type=str)[0] != SPACE * 3 or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model normalises texts or has no byte pieces")
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.end = model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {piece: b for b, piece in enumerate(self.bytes)}
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.texts = ["" if i in special else piece for i, piece in enumerate(self.pieces)]
        self.texts[model.unk_id()] = model.decode([model.unk_id()])
        self.ids = {self.pieces[i]: i for i in range(size) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # The last merge that makes each piece: its two halves.
        self.halves: dict[str, tuple[str, str]] = {}
        self.pairs: dict[str, bool] = {}  # by both pieces, a space between
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            steps = self.merge(piece)
            if len(steps[-1]) == 1:  # others never appear in an encoding
                self.finder.add_word(piece, len(piece))
                if len(steps) > 1:
                    self.halves[piece] = tuple(steps[-2])
        self.finder.make_automaton()
        self.cut = self._cut_pattern([piece for piece in self.ids if len(piece) > 1])
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def _cut_pattern(long_pieces: list[str]) -> re.Pattern:
        """Matches the units of a text that no piece reaches across: runs of
        letters and runs of other characters, each with the spaces before."""
        if any(SPACE in piece.lstrip(SPACE) for piece in long_pieces):
            return re.compile(r"(?s:.+)")
        joined = set("".join(long_pieces))
        alone = "".join(c for c in "\n\t" if c not in joined)
        letter = re.compile(r"[^\W\d_]")
        pairs = {pair for piece in long_pieces for pair in zip(piece.lstrip(SPACE), piece.lstrip(SPACE)[1:])}
        mixed = {c for pair in pairs if bool(letter.match(pair[0])) != bool(letter.match(pair[1])) for c in pair}
        mixed = re.escape("".join(sorted(c for c in mixed if letter.match(c))))
        others = rf"(?:[\d_{mixed}]|(?![{SPACE}{alone}])\W)+"
        return re.compile(rf"{SPACE}*[^\W\d_{mixed}]+|{SPACE}*{others}|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def merge(self, text: str) -> list[list[str]]:
        """Byte-pair merging as defined, step by step: join the best pair, the
        leftmost of equals, until none is left."""
        steps = [list(text)]
        while True:
            parts = steps[-1]
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return steps
            i = -max(pairs)[1]
            steps.append(parts[:i] + [parts[i] + parts[i + 1]] + parts[i + 2 :])

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces can stand side by side in an encoding.

        Follows the merging of both backwards.  At no time may the parts at
        the border have formed a better pair than the merge that came next.
        """
        scores, halves = self.scores, self.halves
        next_merge, on_right = float("-inf"), False
        while True:
            across = scores.get(left + right)
            if across is not None and (across > next_merge or on_right and across == next_merge):
                return False
            made_left = scores[left] if left in halves else None
            made_right = scores[right] if right in halves else None
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left < made_right:
                next_merge, on_right, left = made_left, False, halves[left][1]
            else:
                next_merge, on_right, right = made_right, True, halves[right][0]

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters without a piece stand alone."""
        size, at, taken = len(text), 0, []
        lengths: list[list[int]] = [[] for _ in range(size + 1)]  # by start, ascending
        for end, length in self.finder.iter(text):
            lengths[end - length + 1].append(length)
        failed = bytearray(size // 8 + 1)
        pairs = self.pairs
        options = lengths[0][:] or [1]
        waiting = []  # shorter pieces still to try, for each piece taken
        while at < size:
            while options:
                piece = text[at : at + options.pop()]
                end = at + len(piece)
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                if taken:
                    pair = f"{taken[-1]} {piece}"
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= MAX_REMEMBERED:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(taken[-1], piece)
                    if not fits:
                        continue
                taken.append(piece)
                waiting.append(options)
                at = end
                options = lengths[at][:] or [1]
                break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken.pop())
                options = waiting.pop()
        return taken

    def unit_ids(self, unit: str) -> tuple[int, ...]:
        """The ids of a unit, remembered in two generations of bounded size."""
        ids = self.earlier.get(unit)
        if ids is None:
            found = []
            for piece in [unit] if self.finder.exists(unit) else self.split(unit):
                known = self.ids.get(piece)
                found.extend([known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8")])
            ids = tuple(found)
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self.remembered) >= MAX_REMEMBERED:
                self.earlier, self.remembered = self.remembered, {}
            self.remembered[unit] = ids
        return ids

    def encode(self, text: str, end: bool = True) -> list[int]:
        """The ids of a text, with the end id after them."""
        ids: list[int] = []
        if text:
            known, add = self.remembered.get, ids.extend
            for unit in self.cut.findall(SPACE + text.replace(" ", SPACE)):
                add(known(unit) or self.unit_ids(unit))
        if end:
            ids.append(self.end)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space put in front.

        Bytes that are not UTF-8 become U+FFFD one by one.
        """
        parts: list[str] = []
        pending = bytearray()
        texts, byte_of = self.texts, self.byte_of
        for i in ids:
            if i in byte_of:
                pending.append(byte_of[i])
                continue
            if pending:
                parts.append(_text_of(pending))
                pending = bytearray()
            parts.append(texts[i])
        if pending:
            parts.append(_text_of(pending))
        text = "".join(parts)
        return text.removeprefix(SPACE).replace(SPACE, " ")


def _text_of(data: bytearray) -> str:
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        text, at = [], 0
        while at < len(data):
            for size in (1, 2, 3, 4):
                try:
                    text.append(data[at : at + size].decode("utf-8"))
                    at += size
                    break
                except UnicodeDecodeError:
                    continue
            else:
                text.append("�")
                at += 1
        return "".join(text)


_codecs: dict[str, PieceCodec] = {}


def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per process."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_documents(docs: DataFrame, model_file: str, decoded: bool = True) -> DataFrame:
    """``doc_id, ids`` and, if asked for, ``decoded``: the ids of each whole
    text, ended by the end id, and the text decoded from them.

    A null text counts as empty; rows with the same id are encoded each; other
    columns are ignored.
    """

    def run(batches: Iterator[list]) -> Iterator[list]:
        model = codec(model_file)
        for doc_ids, texts in batches:
            ids = [model.encode(text or "") for text in texts]
            yield [doc_ids, ids, [model.decode(x) for x in ids]] if decoded else [doc_ids, ids]

    return map_rows(docs, ["doc_id", "text"], "doc_id long, ids array<int>" + ", decoded string" * decoded, run, most=TEXTS_AT_ONCE)
