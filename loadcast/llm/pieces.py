"""Encode texts as SentencePiece ids with seeded merge dropout, and decode them without loss."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.rolling import mix, range_hashes
from loadcast.sources.tables import read_table

MARK = "▁"  # stands for a blank in the vocabulary
LONG = 64  # symbols of a unit that gets an agenda of its own
TOGETHER = 1 << 14  # units merged in step, few enough to stay in a processor's cache
SLICE_CHARS = 1 << 19  # texts encoded together; a longer text forms its own slice
_NEVER = 1 << 30  # rank of neighbours that don't merge


@dataclass
class Pieces:
    """A vocabulary as arrays.

    ``char_ids`` has the id of every code point, -1 where it is spelled in
    bytes. ``slots`` and ``merges`` are a hash table from two neighbours to the
    piece they make and its rank. ``data`` and ``bounds`` hold the bytes that
    each id stands for. ``first_byte`` is the id of byte 0.
    """

    char_ids: np.ndarray
    slots: np.ndarray
    merges: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    first_byte: int


def _slot(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """Read a serialised SentencePiece model of the merge type that has pieces for all bytes."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    first_byte = names.index("<0x00>")
    plain = {names[i]: i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    by_score: dict[float, int] = {}  # pieces of one score have one rank and merge from left to right
    for i in sorted(plain.values(), key=lambda i: -model.get_score(i)):
        by_score.setdefault(model.get_score(i), len(by_score))
    pairs = [(plain[name[:cut]] * size + plain[name[cut:]], i, by_score[model.get_score(i)])
             for name, i in plain.items() for cut in range(1, len(name)) if name[:cut] in plain and name[cut:] in plain]
    slots, merges = np.full(1 << 20, -1, np.int64), np.zeros((1 << 20, 2), np.int64)
    for at, (key, i, rank) in zip(_slot(np.array([p[0] for p in pairs])).tolist(), pairs):
        while slots[at] >= 0:
            at = (at + 1) % len(slots)
        slots[at], merges[at] = key, (i, rank)
    char_ids = np.full(0x110000, -1, np.int64)
    for name, i in plain.items():
        if len(name) == 1:
            char_ids[ord(name)] = i
    char_ids[ord(" ")], char_ids[ord(MARK)] = char_ids[ord(MARK)], -1  # the mark itself, in a text, isn't a blank
    texts = [bytes([i - first_byte]) if model.is_byte(i) else name.replace(MARK, " ").encode() if name in plain else b"" for i, name in enumerate(names)]
    return Pieces(char_ids, slots, merges, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), first_byte)


def _ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given runs of ``flat``, end to end."""
    return flat[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def _candidates(pieces: Pieces, left: np.ndarray, right: np.ndarray, place: np.ndarray, salt: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """What each pair of neighbours merges to, and its rank: ``_NEVER`` if it doesn't or is skipped.

    A candidate is known by its unit's salt, the place where it begins and the
    piece it would make; the hash of these decides whether it is skipped.
    """
    key = left * (len(pieces.bounds) - 1) + right
    at = _slot(key)
    there = pieces.slots[at]
    look = np.flatnonzero((there != key) & (there >= 0))
    while len(look):
        at[look] = (at[look] + 1) % len(pieces.slots)
        there[look] = pieces.slots[at[look]]
        look = look[(there[look] != key[look]) & (there[look] >= 0)]
    known = there == key
    made, rank = pieces.merges[at].T
    if dropout > 0:
        drawn = mix(salt ^ mix(place.astype(np.uint64) << np.uint64(20) ^ made.astype(np.uint64)))
        known &= (drawn >> np.uint64(11)).astype(float) >= dropout * 2**53
    return made, np.where(known, rank, _NEVER)


def merge_one(pieces: Pieces, ids: np.ndarray, salt: int, dropout: float) -> list[int]:
    """Merge one unit's symbols with an agenda of candidates, best rank and then leftmost first."""
    n = len(ids)
    ids, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(lefts: list[int]) -> None:
        lefts = [i for i in lefts if i >= 0 and after[i] < n]
        if lefts:
            left, right, place = np.array([(ids[i], ids[after[i]], i) for i in lefts]).T
            for i, made, rank in zip(lefts, *_candidates(pieces, left, right, place, np.uint64(salt), dropout)):
                if rank < _NEVER:
                    heapq.heappush(agenda, (int(rank), i, ids[i], ids[after[i]], int(made)))

    offer(list(range(n)))
    while agenda:
        _, i, left, right, made = heapq.heappop(agenda)
        j = after[i]
        if ids[i] != left or j >= n or ids[j] != right:
            continue  # one of the two has merged with its other neighbour since
        ids[i], ids[j], after[i] = made, -1, after[j]
        if after[j] < n:
            before[after[j]] = i
        offer([before[i], i])
    return [i for i in ids if i >= 0]


def merge_all(pieces: Pieces, ids: np.ndarray, sizes: np.ndarray, salts: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Do what ``merge_one`` does for many units, laid end to end: each step makes every unit's next merge.

    Returns the pieces of all units end to end, and their number per unit.
    """
    unit = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    made, rank = _candidates(pieces, ids, np.append(ids[1:], 0), place, salts[unit], dropout)
    rank[np.append(unit[1:] != unit[:-1], True)] = _NEVER
    done = []
    while len(ids):
        starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
        live = best >> 32 < _NEVER
        keep = np.repeat(live, np.diff(np.append(starts, len(ids))))
        done.append((unit[~keep], ids[~keep]))
        at = best[live] & 0xFFFFFFFF
        ids[at] = made[at]
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        unit, place, ids, made, rank = (x[keep] for x in (unit, place, ids, made, rank))
        near = np.concatenate([at, at[(at > 0) & (unit[at - 1] == unit[at])] - 1])
        rank[near] = _NEVER
        near = near[near + 1 < len(ids)]
        near = near[unit[near + 1] == unit[near]]
        made[near], rank[near] = _candidates(pieces, ids[near], ids[near + 1], place[near], salts[unit[near]], dropout)
    unit, ids = (np.concatenate(x) for x in zip(*done)) if done else (unit, ids)
    return ids[np.argsort(unit, kind="stable")], np.bincount(unit, minlength=len(sizes))


def encode(pieces: Pieces, texts: list[str], seed: int = 0, dropout: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and their number per text.

    A text is cut into units that no piece reaches across: blanks with the word
    after them, and characters that are spelled in bytes. Every occurrence of a
    unit draws its own skips, from the seed, its whole text and its place there.
    Units without draws are merged once for all that are equal.
    """
    marked = [" " + t if t else t for t in texts]
    chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, marked)])
    if not len(chars):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    symbols, blank = pieces.char_ids[chars], chars == 32
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    first |= symbols < 0
    first[1:] |= symbols[:-1] < 0
    first[bounds[:-1][bounds[:-1] < len(chars)]] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(chars))
    codes = chars.astype(np.uint64) + np.uint64(1)
    keys = range_hashes(codes, start, end)
    if dropout > 0:
        text_of = np.searchsorted(bounds, start, "right") - 1
        place = (start - bounds[text_of]).astype(np.uint64)
        own = mix(range_hashes(codes, bounds[:-1], bounds[1:]) ^ mix(np.full(len(texts), seed % 2**64, np.uint64) + np.uint64(1)))[text_of]
        keys ^= np.where(end - start > 1, mix(own + place), np.uint64(0))
    keys, example, which = np.unique(keys, return_index=True, return_inverse=True)
    begin, size = start[example], (end - start)[example]

    spelled, long_ = symbols[begin] < 0, size > LONG
    short = np.flatnonzero(~spelled & ~long_)
    short = short[np.argsort(size[short], kind="stable")]  # units of one size take about as many steps
    parts = [short[i : i + TOGETHER] for i in range(0, len(short), TOGETHER)]
    merged = [merge_all(pieces, _ragged(symbols, begin[p], size[p]), size[p], keys[p], dropout) for p in parts]
    others = np.flatnonzero(spelled | long_)
    rest = [[pieces.first_byte + b for b in chr(chars[begin[i]]).encode()] if spelled[i] else merge_one(pieces, symbols[begin[i] : begin[i] + size[i]], int(keys[i]), dropout) for i in others]
    flat = np.concatenate([*(ids for ids, _ in merged), np.array([i for r in rest for i in r], np.int64)])
    n = np.zeros(len(keys), np.int64)
    n[others] = [len(r) for r in rest]
    for p, (_, counts) in zip(parts, merged):
        n[p] = counts
    order = np.concatenate([short, others])
    offset = np.zeros(len(keys), np.int64)
    offset[order] = np.cumsum(n[order]) - n[order]
    per_unit = n[which]
    sums = np.append(0, np.cumsum(per_unit))
    return _ragged(flat, offset[which], per_unit), np.diff(sums[np.searchsorted(start, bounds)])


def decode(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The UTF-8 texts that ``encode`` was given."""
    sizes = np.diff(pieces.bounds)[ids]
    data = _ragged(pieces.data, pieces.bounds[ids], sizes).tobytes()
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
    return [data[a + 1 : b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(sizes):
        end, total = row, 0
        while end < len(sizes) and (end == row or total + sizes[end] <= SLICE_CHARS):
            total += sizes[end]
            end += 1
        yield row, end
        row = end


def _stored_ids(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a column end to end, and their number per row; null has none."""
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """Add ``pieces``, the ids of each whole text, and ``lossless`` to all columns of ``docs``.

    While a word's pieces are merged, each candidate merge is skipped with
    probability ``dropout``, as a hash keyed with ``seed`` decides. So words are
    split in several ways across texts, and the same text and seed always give
    the same ids. Without dropout these are the model's own ids, except that
    the vocabulary's mark for blanks, if a text holds it, is spelled in bytes,
    so that it isn't read back as a blank. ``lossless`` says that decoding the
    ids gives the text back. A null text has null in both columns, an empty one no ids.
    Columns with the added names are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("pieces", "lossless")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in _slices([len(t or "") for t in texts]):
                own = [t or "" for t in texts[a:b]]
                ids, counts = encode(pieces, own, seed, dropout)
                null = pa.array([t is None for t in texts[a:b]])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()), mask=null)
                same = [t.encode() == d for t, d in zip(own, decode(pieces, *_stored_ids(lists)))]
                yield pa.RecordBatch.from_arrays([batch["doc"].slice(a, b - a), lists, pa.array(same, mask=null.to_numpy(zero_copy_only=False))], ["doc", "pieces", "lossless"])

    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, pieces array<int>, lossless boolean").select("doc.*", "pieces", "lossless")


def decode_texts(docs: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``text``, which the ids in ``pieces_col`` stand for, to all columns of ``docs``.

    The ids are those of ``encode_texts`` with the same model, whatever its seed
    and dropout. Null ids give a null text. A column named ``text`` is replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("doc"), F.col(pieces_col).cast("array<int>").alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for a, b in _slices(batch["pieces"].value_lengths().fill_null(0).to_pylist()):
                lists = batch["pieces"].slice(a, b - a)
                texts = [t.decode() if known else None for t, known in zip(decode(pieces, *_stored_ids(lists)), lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([batch["doc"].slice(a, b - a), pa.array(texts, pa.string())], ["doc", "text"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, text string").select("doc.*", "text")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The ids of all ``documents`` of a folder; the model is ``piece_bpe_32k.model`` in ``TOKENIZER_DIR`` unless given."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, model_path).drop("text")
