"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

The vocabulary file is read with the ``sentencepiece`` library, but texts are
encoded here: the symbols of a segment start as single characters, an agenda
holds every adjacent pair that forms a piece, and the best-scored pair (the
leftmost of equals) merges first until no pair is left. No piece of such a
vocabulary has a space mark after another character, so a text can be cut
before each stretch of spaces and each distinct segment is encoded once a task.
Short segments are merged together: their agendas are the rows of a matrix, and
each step merges the best pair of every row. Every Arrow batch hands its new segments to the library too and fails if a
single id differs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame

from linkweave.llm.arrow import text_function

SPACE = "▁"
_SEGMENTS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Segments kept in memory by a Python worker (about 50 MB); the store is emptied when it is full.
MAX_KEPT_SEGMENTS = 200_000
#: Longer segments are encoded each time they occur, so that the store stays small.
MAX_KEPT_CHARS = 64
#: Segments of up to these lengths share a matrix; longer ones are merged one by one.
MATRIX_CHARS = (8, 12, 20, 40)

_NO_RANK = np.int32(2**31 - 1)


class PieceCodec:
    """A merge-type vocabulary with its encoder and decoder."""

    def __init__(self, library):
        self.library = library
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        special = {
            i for i in range(size)
            if library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i)
        }
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        # Rank 0 merges first; pieces with equal scores share a rank.
        scores = {p: library.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        order = {x: rank for rank, x in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {p: order[x] for p, x in scores.items()}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if library.is_byte(i)}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        self.end_id = library.eos_id()
        self.surfaces = [
            "" if library.is_control(i) else library.decode([i]) if library.is_unknown(i) else p.replace(SPACE, " ")
            for i, p in enumerate(self.pieces)
        ]
        if library.normalize(" a  bﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}bﬁ{SPACE}":
            raise ValueError("the vocabulary asks for a text normalisation that is not supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        self.kept: dict[str, bytes] = {}
        self._fill_pair_table()

    def _fill_pair_table(self) -> None:
        """Which piece two pieces form: sorted keys of both ids, and the ids and ranks of what they form."""
        pairs = sorted(
            (self.ids[p[:i]] << 32 | self.ids[p[i:]], self.ids[p], rank)
            for p, rank in self.ranks.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        keys, formed, ranks = zip(*pairs, (2**63 - 1, -1, _NO_RANK))
        self.pair_keys, self.pair_ids, self.pair_ranks = np.array(keys), np.array(formed, np.int32), np.array(ranks, np.int32)
        letters = {ord(p): i for p, i in self.ids.items() if len(p) == 1}
        self.letter_ids = np.full(max(letters) + 2, -1, np.int32)
        self.letter_ids[list(letters)] = list(letters.values())

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ranks of the pieces that pairs of ids form; -1 and the highest rank if there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ids[at], -1), np.where(found, self.pair_ranks[at], _NO_RANK)

    def merge_together(self, segments: list[str], width: int) -> dict[str, bytes]:
        """Packed ids of segments of up to ``width`` characters.

        A character that is no piece keeps a number of its own, above all ids, and becomes bytes in the end.
        """
        codes = np.array(segments, f"U{width}").view(np.int32).reshape(len(segments), width)
        letters = self.letter_ids[np.minimum(codes, len(self.letter_ids) - 1)]
        used = np.arange(width) < np.array([len(s) for s in segments])[:, None]
        symbols = np.full((len(segments), width + 1), -1, np.int32)
        symbols[:, :-1] = np.where(used, np.where(letters < 0, codes + len(self.pieces), letters), -1)
        rows = np.arange(len(segments))
        formed, ranks = self._pairs(symbols[:, :-1], symbols[:, 1:])
        places = np.arange(width)
        out = {}
        while len(rows):
            best = ranks.argmin(axis=1)  # the leftmost of equals
            row = np.arange(len(rows))
            done = ranks[row, best] == _NO_RANK
            if done.any():
                ids = symbols[done]
                ends = 4 * np.cumsum((ids >= 0).sum(axis=1))
                data, start = ids[ids >= 0].tobytes(), 0
                for i, end in zip(rows[done].tolist(), ends.tolist()):
                    out[segments[i]] = data[start:end]
                    start = end
                for i in rows[done][(ids >= len(self.pieces)).any(axis=1)].tolist():
                    out[segments[i]] = self._with_bytes(out[segments[i]])
                rows, symbols, formed, ranks, best = (x[~done] for x in (rows, symbols, formed, ranks, best))
                row = row[: len(rows)]
            merged = formed[row, best]
            later = places > best[:, None]
            symbols[:, :-1] = np.where(later, symbols[:, 1:], symbols[:, :-1])
            symbols[row, best] = merged
            for pairs in (formed, ranks):
                pairs[:, :-1] = np.where(later[:, :-1], pairs[:, 1:], pairs[:, :-1])
            formed[:, -1], ranks[:, -1] = -1, _NO_RANK
            formed[row, best], ranks[row, best] = self._pairs(merged, symbols[row, best + 1])
            inner = np.flatnonzero(best > 0)
            before = best[inner] - 1
            formed[inner, before], ranks[inner, before] = self._pairs(symbols[inner, before], merged[inner])
        return out

    def _with_bytes(self, packed: bytes) -> bytes:
        ids: list[int] = []
        for i in np.frombuffer(packed, np.int32).tolist():
            known = i < len(self.pieces)
            ids += [i] if known else [self.byte_ids[b] for b in chr(i - len(self.pieces)).encode()]
        return np.array(ids, np.int32).tobytes()

    def merge_all(self, segments: list[str]) -> dict[str, bytes]:
        """Packed ids of every segment."""
        segments = sorted(segments, key=len)
        out: dict[str, bytes] = {}
        start = 0
        for width in MATRIX_CHARS:
            end = bisect_right(segments, width, key=len)
            if end > start:
                out |= self.merge_together(segments[start:end], width)
            start = end
        return out | {s: np.array(self.merge(s), np.int32).tobytes() for s in segments[start:]}

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment: merge the best-ranked adjacent pair until none is left."""
        symbols = list(segment)
        n = len(symbols)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        rank_of = self.ranks.get
        # An entry holds rank and left position in one number, so equals merge from the left.
        agenda = [
            (rank << 32) + i
            for i in range(n - 1)
            if (rank := rank_of(symbols[i] + symbols[i + 1])) is not None
        ]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            # The entry is out of date if either side has merged since it was made.
            if right >= n or not symbols[left] or rank_of(symbols[left] + symbols[right]) != entry >> 32:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (rank := rank_of(symbols[left] + symbols[right])) is not None:
                    heappush(agenda, (rank << 32) + left)
            if (right := left) and (left := before[right]) >= 0:
                if (rank := rank_of(symbols[left] + symbols[right])) is not None:
                    heappush(agenda, (rank << 32) + left)
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                known = self.ids.get(symbol)
                ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text as int32 arrays, each with the end id last."""
        split = [_SEGMENTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        kept = self.kept
        if len(kept) > MAX_KEPT_SEGMENTS:
            kept.clear()
        packed = self.merge_all([s for s in set().union(*split) if s not in kept])
        self.check(packed)
        kept.update(packed)
        end = np.array([self.end_id], np.int32).tobytes()
        out = [np.frombuffer(b"".join([kept[s] for s in segments]) + end, np.int32) for segments in split]
        for s in packed:
            if len(s) > MAX_KEPT_CHARS:
                del kept[s]
        return out

    def check(self, encoded: dict[str, bytes]) -> None:
        """Raise if the library encodes any of these segments in another way."""
        segments = [s for s in encoded if s != SPACE]
        # The library puts a space mark in front itself.
        expected = self.library.encode([s[1:] for s in segments], num_threads=1)
        if b"".join([encoded[s] for s in segments]) == np.array(list(chain.from_iterable(expected)), np.int32).tobytes():
            return
        for s, ids in zip(segments, expected, strict=True):
            if (own := np.frombuffer(encoded[s], np.int32).tolist()) != ids:
                raise ValueError(f"segment {s!r} encodes to {own}, the library gives {ids}")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control ids vanish, bytes join up, the first space goes."""
        if self.bytes_of.keys().isdisjoint(ids):
            return self._trimmed("".join([self.surfaces[i] for i in ids]), ids)
        parts: list[str] = []
        is_byte = self.bytes_of.__contains__
        for bytes_only, run in groupby(ids, is_byte):
            if bytes_only:
                # Bytes that are no valid UTF-8 give one replacement character each.
                text = bytes([self.bytes_of[i] for i in run]).decode("utf-8", "surrogateescape")
                parts.append(text if text.isprintable() else re.sub("[\udc80-\udcff]", "\ufffd", text))
            else:
                parts += map(self.surfaces.__getitem__, run)
        return self._trimmed("".join(parts), ids)

    def _trimmed(self, text: str, ids: list[int]) -> str:
        """``text`` without the space that the first visible piece of ``ids`` starts with."""
        first = next((self.pieces[i] for i in ids if self.surfaces[i]), "")
        return text[1:] if first.startswith(SPACE) else text


@lru_cache(maxsize=2)
def load_codec(model: bytes) -> PieceCodec:
    """The codec of a vocabulary file's content; a Python worker keeps it for its next tasks."""
    import sentencepiece

    return PieceCodec(sentencepiece.SentencePieceProcessor(model_proto=model))


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (the end id last) and ``decoded_text`` to every row.

    ``model_file`` is read once where the job is planned; its content, a few
    hundred KB, travels with the tasks. A null text counts as empty and gives
    the end id alone. Columns that already have these names are replaced.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def start():
        codec = load_codec(model)

        def work(texts: list) -> list:
            # Ids stay packed until the batch is done; only one text's are Python numbers at a time.
            encoded = codec.encode([t or "" for t in texts])
            return [{"token_ids": ids, "decoded_text": codec.decode(ids.tolist())} for ids in encoded]

        return work

    code = text_function(start, "struct<token_ids: array<int>, decoded_text: string>")
    rest = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded_text", "_code")]
    coded = docs.select(*rest, code(docs[text_col]).alias("_code"))
    return coded.select(*rest, "_code.token_ids", "_code.decoded_text")
