"""SentencePiece-style encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores add up to the most (Viterbi search).
Pieces are found with a double-array trie over UTF-8 bytes; a character that no piece
covers falls back to its bytes.  In the vocabulary a space is written as the marker
U+2581, and a text begins with one extra space that decoding removes.  Both directions
work on whole batches with numpy, and distinct words are searched once a batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marketlens.llm.text import byte_runs, text_chunks

MARKER = "▁"
KNOWN_UNITS = 1_000_000


def _made_by_merges(path: str) -> bool:
    from sentencepiece import sentencepiece_model_pb2 as model_format

    with open(path, "rb") as file:
        spec = model_format.ModelProto.FromString(file.read()).trainer_spec
    return spec.model_type == model_format.TrainerSpec.BPE


@dataclass
class PieceModel:
    """A vocabulary: bytes of each id, log scores, and the trie of its ordinary pieces.

    ``base`` and ``check`` form the double array: the child of state s over byte b is
    base[s] + b if check there is s.  ``piece`` has the id that ends in a state, or -1.
    """

    data: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    unknown_score: float
    known: tuple = field(default=(), repr=False)

    @classmethod
    def build(cls, pieces: list[tuple[str, float]], byte_ids: dict[int, int],
              special: set[int] = frozenset()) -> "PieceModel":
        """``pieces`` by id with scores; ``byte_ids`` maps each byte to its fallback piece;
        ``special`` ids are never matched in a text and decode to nothing."""
        if set(byte_ids) != set(range(256)):
            raise ValueError("the vocabulary needs a fallback piece for each of the 256 bytes")
        fallback = {i: bytes([b]) for b, i in byte_ids.items()}
        raw = [b"" if i in special else fallback.get(i) or text.replace(MARKER, " ").encode()
               for i, (text, _) in enumerate(pieces)]
        words = {p: i for i, p in reversed(list(enumerate(raw))) if p and i not in fallback}
        if crossing := [p for p in words if not re.fullmatch(rb" *[^ \n]*", p)]:
            raise ValueError(f"pieces go beyond a word: {crossing[:3]}")
        scores = np.array([s for _, s in pieces], np.float64)
        offsets = np.zeros(len(raw) + 1, np.int64)
        np.cumsum([len(p) for p in raw], out=offsets[1:])
        return cls(np.frombuffer(b"".join(raw), np.uint8), offsets, scores,
                   np.array([byte_ids[b] for b in range(256)], np.int64), *_double_array(words),
                   float(min((scores[i] for i in words.values()), default=0.0)) - 10.0)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Reads a .model file with byte fallback.  A model made by byte-pair merges holds
        merge ranks instead of log scores; by Zipf's law, the score is then -log(rank)."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        scores = np.array([model.get_score(i) for i in ids])
        ordinary = np.array([i not in special and not model.is_byte(i) for i in ids])
        if _made_by_merges(path):
            scores = np.where(ordinary, -np.log(np.maximum(-scores, 0) + 2), 0.0)
        return cls.build([(model.id_to_piece(i), float(scores[i])) for i in ids], byte_ids, special)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin and end."""
        parts = [b" " + t if t else b"" for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        rows = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=rows[1:])
        if not len(data):
            return np.zeros(0, np.int64), np.zeros_like(rows)
        # A unit is a run of spaces and what follows it up to the next space or line end.
        space, line = data == 32, data == 10
        begins = line.copy()
        begins[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
        begins[rows[:-1][rows[:-1] < rows[1:]]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, first, same = np.unique(byte_runs(data, starts, ends), return_index=True,
                                      return_inverse=True)
        ids, begin, end = self._pieces_of(data, keys, starts[first], ends[first])
        ids, unit_edges = _gather(ids, begin[same], end[same])
        return ids, unit_edges[np.searchsorted(starts, rows)]

    def _pieces_of(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For units with sorted hashes ``keys``, an array of ids and where in it each
        unit's begin and end.  Remembers up to ``KNOWN_UNITS`` units between batches."""
        none = np.zeros(0, np.int64)
        known, low, high, ids = self.known or (np.zeros(0, np.uint64), none, none, none)
        if len(known) + len(keys) > KNOWN_UNITS:
            known, low, high, ids = np.zeros(0, np.uint64), none, none, none
        at = np.searchsorted(known, keys)
        new = np.append(known, 0)[at] != keys
        new |= at == len(known)
        fresh, edges = self._search(*_gather(data, starts[new], ends[new]))
        begin, end = (np.zeros(len(keys), np.int64) for _ in range(2))
        begin[new], end[new] = len(ids) + edges[:-1], len(ids) + edges[1:]
        begin[~new], end[~new] = low[at[~new]], high[at[~new]]
        ids = np.concatenate([ids, fresh])
        known = np.concatenate([known, keys[new]])
        order = np.argsort(known, kind="stable")
        self.known = (known[order], np.concatenate([low, begin[new]])[order],
                      np.concatenate([high, end[new]])[order], ids)
        return ids, begin, end

    def _search(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each unit data[edges[i]:edges[i + 1]]."""
        n = len(data)
        unit_end = np.repeat(edges[1:], np.diff(edges))
        place = np.arange(n)
        if not n:
            return np.zeros(0, np.int64), np.zeros(len(edges), np.int64)
        found, at, state = [], place, np.zeros(n, np.int64)
        while len(at):
            step = self.base[state] + data[at]
            ok = self.check[step] == state
            place, at, state = place[ok], at[ok] + 1, step[ok]
            hit = self.piece[state] >= 0
            found.append((place[hit], at[hit], self.piece[state[hit]]))
            inside = at < unit_end[place]
            place, at, state = place[inside], at[inside], state[inside]
        # Characters that no piece of one character covers stand for their bytes.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(lead[1:], n)
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        size = np.zeros(n + 1, np.int64)
        size[lead] = after - lead
        single = np.zeros(n, bool)
        single[start[end - start == size[start]]] = True
        bare = ~single[lead]
        start = np.concatenate([start, lead[bare]])
        end = np.concatenate([end, after[bare]])
        piece = np.concatenate([piece, np.full(bare.sum(), -1)])
        score = np.where(piece >= 0, self.scores[piece], self.unknown_score)
        unit_start = np.repeat(edges[:-1], np.diff(edges))
        depth = end - unit_start[start]
        # By depth, then end, then start.
        order = np.argsort((depth * (n + 1) + end) * (n + 1) + start)
        start, end, piece, score = start[order], end[order], piece[order], score[order]
        best = np.full(n + 1, -np.inf)
        begin = np.zeros(n + 1)  # a unit's first place has score 0, also where another ends
        back = np.zeros(n + 1, np.int64)
        levels = np.flatnonzero(np.diff(depth[order], prepend=0))
        heads = edges[:-1]
        is_head = np.zeros(n + 1, bool)
        is_head[heads] = True
        for a, b in zip(levels, np.append(levels[1:], len(start))):
            s, e = start[a:b], end[a:b]
            total = np.where(is_head[s], begin[s], best[s]) + score[a:b]
            group = np.flatnonzero(np.diff(e, prepend=-1))
            top = np.maximum.reduceat(total, group)
            sizes = np.diff(np.append(group, b - a))
            winner = np.where(total == np.repeat(top, sizes), np.arange(a, b), b)
            best[e[group]], back[e[group]] = top, np.minimum.reduceat(winner, group)
        chosen = np.full(n, -2)
        at = edges[1:]
        low = heads
        while len(at):
            edge = back[at]
            s = start[edge]
            chosen[s] = piece[edge]
            bare = piece[edge] < 0
            for offset in range(4):
                more = s[bare] + offset
                more = more[more < at[bare]]
                chosen[more] = self.byte_ids[data[more]]
            going = s > low
            at, low = s[going], low[going]
        kept = np.flatnonzero(chosen >= 0)
        return chosen[kept], np.searchsorted(kept, edges)

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """The texts of the ids between each two neighbouring edges."""
        data, ends = _gather(self.data, self.offsets[ids], self.offsets[ids + 1])
        whole, places = data.tobytes(), ends[edges]
        return [whole[a + (whole[a:a + 1] == b" "):b] for a, b in zip(places, places[1:])]


def _gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """values[start:end] of each pair in a row, and the edges between them."""
    edges = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=edges[1:])
    return values[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], ends - starts)], edges


def _double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places the trie of ``words`` level by level at the first free slots that fit."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, i in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = i
    size = 2 * len(children) + 1024
    base, check, piece = (np.full(size, fill, np.int64) for fill in (0, -1, -1))
    used = bytearray(size)
    used[0], free, queue = 1, 1, [(0, 0)]
    for node, state in queue:
        if not children[node]:
            continue
        keys = sorted(children[node])
        slot = max(free, keys[0])
        while True:
            slot = used.index(0, slot)
            if all(not used[slot - keys[0] + k] for k in keys):
                break
            slot += 1
        base[state] = slot - keys[0]
        for k in keys:
            child = slot - keys[0] + k
            used[child], check[child], piece[child] = 1, state, ends[children[node][k]]
            queue.append((children[node][k], child))
        free = used.index(0, free)
        if len(used) - max(slot, free) < 1024:
            used.extend(bytes(size))
            base = np.concatenate([base, np.zeros(size, np.int64)])
            check, piece = (np.concatenate([x, np.full(size, -1)]) for x in (check, piece))
    return base, check, piece


def _shared(spark: SparkSession, model: PieceModel) -> Callable[[], PieceModel]:
    """The model on the executors; it is a few MB however large the corpus."""
    parts = spark.sparkContext.broadcast({f.name: getattr(model, f.name) for f in fields(model)})
    return lambda: PieceModel(**parts.value)


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text",
                 out: str = "piece_ids") -> DataFrame:
    """``docs`` with the column ``out`` of piece ids.  A null text counts as empty and has
    none."""
    shared = _shared(docs.sparkSession, model)
    kept = [f for f in docs.schema.fields if f.name != out]
    schema = StructType([*kept, StructField(out, ArrayType(IntegerType(), False), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            text = batch.schema.names.index(text_col)
            for begin, texts in text_chunks(batch.column(text)):
                ids, edges = own.encode(texts)
                rows = batch.slice(begin, len(texts))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(batch.schema.names.index(f.name)) for f in kept), lists],
                    [*(f.name for f in kept), out])

    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: PieceModel, ids_col: str = "piece_ids",
                 out: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``out``: the text of the piece ids.  Null ids decode to an
    empty text; bytes that form no valid UTF-8 become replacement characters."""
    shared = _shared(encoded.sparkSession, model)
    kept = [f for f in encoded.schema.fields if f.name != out]
    schema = StructType([*kept, StructField(out, StringType(), False)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            lists = batch.column(batch.schema.names.index(ids_col))
            for begin in range(0, len(lists), 256):
                part = lists.slice(begin, 256)
                counts = np.array([0 if x is None else x for x in
                                   pc.list_value_length(part).to_pylist()], np.int64)
                texts = own.decode(part.flatten().to_numpy(zero_copy_only=False),
                                            np.concatenate([[0], np.cumsum(counts)]))
                rows = batch.slice(begin, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(batch.schema.names.index(f.name)) for f in kept),
                     pa.array([t.decode(errors="replace") for t in texts], pa.string())],
                    [*(f.name for f in kept), out])

    return encoded.mapInArrow(decode, schema)
