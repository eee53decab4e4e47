"""Encoding of documents into the pieces of a SentencePiece vocabulary, and back.

Texts repeat their words, so each distinct word is segmented once.  Words end
at spaces and wherever no piece holds the two signs that meet.  A word's
lattice is relational: its substrings up to the longest piece are joined to the
piece table, and the matches are grouped by word.  A fold over them picks the
segmentation:

* in a unigram vocabulary, the path with the highest total score (Viterbi);
* in a merge (BPE) vocabulary, whose scores are merge ranks and do not add up,
  the merges in order of rank, which gives the same pieces as the SentencePiece
  library.

Words of extraordinary length skip the lattice: a heap of merges, or Viterbi
along the word, gives the same pieces in memory that grows with the word alone.

Documents are then put together from their words.  The most frequent words are
sent to every executor, up to a fixed size; rarer ones are joined to the
documents that hold them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from emporia.llm.hashing import SpanHashes
from emporia.llm.storage import stored, text_key
from emporia.sources.feeds import read_table

SPACE = "▁"
CACHED_BYTES = 128 << 20
"""So much of the piece ids of words is held by every task."""
FOLDED = 256
"""Words of up to so many characters go through the lattice."""
_HELD_WORDS = 50_000
_PORTION = 1 << 18


@dataclass(frozen=True)
class PieceVocabulary:
    """``pieces``: ``(text, id, score)`` of the ordinary pieces; ``byte_ids``: ids of the 256 single bytes, or none."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    unknown_id: int
    merges: bool

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file that leaves texts as they are (identity normalisation)."""
        model = sentencepiece.SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        named = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        # A merge vocabulary scores its pieces -1, -2, ... in order of merging; log probabilities have fractions.
        return cls(pieces, [named[f"<0x{b:02X}>"] for b in range(256)] if named else [], model.unk_id(),
                   all(s == int(s) for _, _, s in pieces))


class WordCutter:
    """Cuts texts into words at places that no piece spans."""

    def __init__(self, vocabulary: PieceVocabulary):
        pairs = {pair for p, _, _ in vocabulary.pieces for pair in zip(p, p[1:])}
        left, right = np.array([[ord(a), ord(b)] for a, b in pairs], np.uint32).reshape(-1, 2).T
        # Neighbours that stand together in a piece, by hash: where others share a place, words are longer than need be.
        self.joined = np.zeros(1 << 22, bool)
        self.joined[self._place(left, right)] = True

    @staticmethod
    def _place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(10)

    def cut(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(signs, ends, words)``: the characters of all texts, where words begin and end, and each text's first word."""
        signs = np.frombuffer("".join(map(marked, texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
        until = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        begins = np.ones(len(signs) + 1, bool)
        space = signs == ord(SPACE)
        begins[1:-1] = ~self.joined[self._place(signs[:-1], signs[1:])] | space[1:] & ~space[:-1]
        begins[until] = True
        ends = np.flatnonzero(begins)
        return signs, ends, np.searchsorted(ends, until)


def _portions(texts: pa.Array) -> Iterator[tuple[slice, list[str | None]]]:
    """Neighbouring texts of about a quarter of a million characters together, with their place."""
    until = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = until[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(until, before + _PORTION, "right")))
        yield slice(start, stop), texts.slice(start, stop - start).to_pylist()
        start = stop


def marked(text: str | None) -> str:
    """A text as the vocabulary sees it: a leading space, and spaces made visible."""
    return (SPACE + text.replace(" ", SPACE)) if text else ""


def word_counts(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``(word, n)`` over all texts."""
    cutter = WordCutter(vocabulary)

    def batch_of(totals: dict[int, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": [w for w, _ in totals.values()], "n": [n for _, n in totals.values()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = SpanHashes(), {}
        for batch in batches:
            for _, texts in _portions(batch["text"]):
                signs, ends, _ = cutter.cut(texts)
                found, first, counts = np.unique(hashes.of(signs, ends[:-1], ends[1:]), return_index=True, return_counts=True)
                text = signs.tobytes().decode("utf-32-le", "surrogatepass")
                for word, a, b, n in zip(found.tolist(), ends[first].tolist(), ends[first + 1].tolist(), counts.tolist()):
                    if word in totals:
                        totals[word][1] += n
                    else:
                        totals[word] = [text[a:b], n]
                if len(totals) > _HELD_WORDS:
                    yield batch_of(totals)
                    totals.clear()
        if totals:
            yield batch_of(totals)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _merged(edges: Column, length: Column) -> Column:
    """A word's cuts after merging by rank, from edges packed as rank, end and size.

    The state has a 1 at every boundary between symbols.  A merge applies where
    exactly two symbols fill its span; ranks only rise while a word is merged,
    so one pass in order of rank is enough.  Merges of equal rank go by where
    they end, shorter ones first, so that runs of one sign grow from the left.
    """
    def step(state: Column, e: Column) -> Column:
        size = e.bitwiseAND(F.lit(0xFF)).cast("int")
        start = F.shiftright(e, 8).bitwiseAND(F.lit(0xFFFFFF)).cast("int") - size + 1
        # Outer boundaries and one between them; the zeros of merged symbols drop out.
        inside = F.substring(state, start, size + 1)
        fits = (F.replace(inside, F.lit("0"), F.lit("")) == "111") & inside.startswith("1") & inside.endswith("1")
        return F.when(fits, F.overlay(state, F.repeat(F.lit("0"), size - 1), start + 1)).otherwise(state)

    return F.aggregate(F.sort_array(edges), F.repeat(F.lit("1"), length + 1), step)


def _best_path(edges: Column, length: Column) -> Column:
    """A word's cuts on the path with the highest total score, by Viterbi over ``(score, until, size)`` edges."""
    def reach(best: Column, end: Column) -> Column:
        into = F.filter(edges, lambda e: e["until"] == end)
        return F.concat(best, F.array(F.array_max(F.transform(into, lambda e: F.struct(
            (best[end - e["size"]]["score"] + e["score"]).alias("score"),
            F.concat(best[end - e["size"]]["cuts"], F.repeat(F.lit("0"), e["size"] - 1), F.lit("1")).alias("cuts"))))))

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit("1").alias("cuts")))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, reach), -1)["cuts"]


def _lattice(words: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``(word, n, edges)``: every piece that occurs in a word, with its place."""
    longest = max((len(p) for p, _, _ in vocabulary.pieces), default=1)
    order = {s: i for i, s in enumerate(sorted({s for _, _, s in vocabulary.pieces}, reverse=True))}
    table = words.sparkSession.createDataFrame([(p, order[s], s) for p, _, s in vocabulary.pieces],
                                               "piece string, rank long, score double")
    table = table.select("*", F.xxhash64("piece").alias("hash"))
    # Single characters need no merge, so a merge lattice starts at two.
    least = 2 if vocabulary.merges else 1
    starts = words.where("word != ''").select("word", "n", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.length("word") - least))).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(least), F.greatest(F.lit(least), F.least(
        F.lit(longest), F.length("word") - F.col("start"))))).alias("size"))
    spans = spans.withColumn("span", F.substring("word", F.col("start") + 1, F.col("size")))
    # Joined by hash, which is cheaper than by text; the text is then compared.
    same = (F.xxhash64("span") == F.col("hash")) & F.col("span").startswith(F.col("piece"))
    matched = spans.join(F.broadcast(table), same, "left")  # a vocabulary's size is fixed
    until = F.col("start") + F.col("size")
    if vocabulary.merges:
        matched = matched.where("piece is not null or start = 0 and size = 2")  # a row at least for every word
        edge = F.shiftleft("rank", 32) + F.shiftleft(until.cast("long"), 8) + F.col("size")
    else:
        # Unknown characters cost more than any piece, as in the SentencePiece library.
        unknown = min((s for _, _, s in vocabulary.pieces), default=0.0) - 10
        matched = matched.where("piece is not null or size = 1")
        edge = F.struct(F.coalesce("score", F.lit(unknown)).alias("score"), until.alias("until"), "size")
    return matched.groupBy("word", "n").agg(F.collect_list(edge).alias("edges"))


def merged_sizes(word: str, ranks: dict[str, float]) -> list[int]:
    """The sizes of a word's pieces after merging neighbours by rank, the first of equal ones first."""
    size, before = [1] * len(word), list(range(-1, len(word) - 1))
    merges = [(ranks[p], i, 2) for i in range(len(word) - 1) if (p := word[i:i + 2]) in ranks]
    heapify(merges)
    while merges:
        _, at, both = heappop(merges)
        after = at + size[at]
        # A merge is out of date if one of its two pieces is gone or has grown.
        if not size[at] or after >= len(word) or size[at] + size[after] != both:
            continue
        size[at], size[after] = both, 0
        if at + both < len(word):
            before[at + both] = at
        for left in (before[at], at):
            right = left + size[left]
            if left >= 0 and right < len(word) and (p := word[left:right + size[right]]) in ranks:
                heappush(merges, (ranks[p], left, len(p)))
    return [s for s in size if s]


def best_sizes(word: str, scores: dict[str, float], unknown: float) -> list[int]:
    """The sizes of a word's pieces on the path with the highest total score."""
    longest, total, size = max(map(len, scores), default=1), [0.0], [0]
    for end in range(1, len(word) + 1):
        score, k = max((total[end - k] + scores.get(word[end - k:end], unknown), -k) for k in range(1, min(longest, end) + 1)
                       if k == 1 or word[end - k:end] in scores)
        total.append(score)
        size.append(-k)
    sizes, end = [], len(word)
    while end:
        sizes.append(size[end])
        end -= size[end]
    return sizes[::-1]


def segmented(words: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``words(word, n)`` with each word's piece ids in ``ids`` and its ``hash``."""
    known = {p: i for p, i, _ in vocabulary.pieces}
    byte_ids, unknown_id = vocabulary.byte_ids, vocabulary.unknown_id
    scores = {p: -s if vocabulary.merges else s for p, _, s in vocabulary.pieces}
    unknown = min(scores.values(), default=0.0) - 10

    def cuts_of(word: str) -> str:
        sizes = merged_sizes(word, scores) if vocabulary.merges else best_sizes(word, scores, unknown)
        return "1" + "".join("0" * (k - 1) + "1" for k in sizes)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SpanHashes()
        for batch in batches:
            out, words = [], batch["word"].to_pylist()
            for word, cuts in zip(words, batch["cuts"].to_pylist()):
                ids, start = [], 0
                for size in map(len, (cuts or cuts_of(word))[1:].split("1")[:-1]):
                    piece, start = word[start:start + size + 1], start + size + 1
                    if piece in known:
                        ids.append(known[piece])
                    else:
                        ids.extend([byte_ids[b] for b in piece.encode()] if byte_ids else [unknown_id])
                out.append(ids)
            ends = np.cumsum([0, *map(len, words)])
            signs = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array(out, pa.list_(pa.int32())), pa.array(hashes.of(signs, ends[:-1], ends[1:]).view(np.int64))],
                names=["word", "n", "ids", "hash"])

    fold, short = _merged if vocabulary.merges else _best_path, F.length("word") <= FOLDED
    # A lattice is many times larger than its word, so words are spread over all partitions however small they are.
    spread = words.where(short).repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    cut = _lattice(spread, vocabulary).select("word", "n", fold(F.col("edges"), F.length("word")).alias("cuts"))
    long = words.where(~short).select("word", "n", F.lit(None).cast("string").alias("cuts"))
    return cut.unionByName(long).mapInArrow(named, "word string, n long, ids array<int>, hash long")


def _taken(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from ``begin`` on, one after the other."""
    return values[np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)]


class WordTable:
    """Piece ids by word hash, in three flat arrays."""

    def __init__(self, hashes: np.ndarray, ends: np.ndarray, ids: np.ndarray):
        self.hashes, self.ends, self.ids = hashes, ends, ids

    @classmethod
    def of(cls, hashes: pa.Array, lists: pa.Array) -> WordTable:
        order = np.argsort(hashes.to_numpy(), kind="stable")
        lists = lists.take(pa.array(order))
        sizes = lists.value_lengths().to_numpy()
        return cls(hashes.to_numpy()[order], np.concatenate(([0], np.cumsum(sizes))), lists.flatten().to_numpy().astype(np.int32))

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes the table holds, and where."""
        at = np.minimum(np.searchsorted(self.hashes, sought), max(len(self.hashes) - 1, 0))
        return (self.hashes[at] == sought if len(self.hashes) else np.zeros(len(sought), bool)), at

    def taken(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of the words at these places, and how many each has."""
        size = self.ends[at + 1] - self.ends[at]
        return _taken(self.ids, self.ends[at], size), size


def _frequent(words: DataFrame, most: int) -> tuple[tuple, int]:
    """The arrays of a ``WordTable`` of up to ``most`` bytes, and the count from which a word is in it."""
    sizes = dict(words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(
        F.sum(F.size("ids") * 4 + 16)).collect())  # 64 rows at most
    power = max(sizes, default=0) + 1
    while power > 0 and sum(n for p, n in sizes.items() if p >= power - 1) <= most:
        power -= 1
    table = words.where(F.col("n") >= 1 << power).select("hash", "ids").toArrow().combine_chunks()
    table = WordTable.of(*(table[c].combine_chunks() for c in ("hash", "ids")))
    return (table.hashes, table.ends, table.ids), 1 << power


def _spelling(vocabulary: PieceVocabulary) -> dict[int, bytes]:
    spelled = {i: p.replace(SPACE, " ").encode() for p, i, _ in vocabulary.pieces}
    return spelled | {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)} | {vocabulary.unknown_id: " ⁇ ".encode()}


def _spelled(ids: np.ndarray, spelling: dict[int, bytes]) -> str:
    return b"".join(map(spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _flat_spelling(vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces in one array, with each id's place and length."""
    spelled = _spelling(vocabulary)
    size = np.zeros(max(spelled) + 1, np.int64)
    size[list(spelled)] = [len(x) for x in spelled.values()]
    flat = np.frombuffer(b"".join(spelled[i] for i in sorted(spelled)), np.uint8)
    return flat, np.cumsum(size) - size, size


def _spelled_texts(ids: np.ndarray, ends: np.ndarray, flat: np.ndarray, place: np.ndarray, size: np.ndarray) -> pa.Array:
    """The texts of many documents at once; document ``i`` has the ids from ``ends[i]`` to ``ends[i + 1]``.

    The ids must come from whole texts, so that single bytes add up to characters.
    """
    until = np.concatenate(([0], np.cumsum(size[ids])))
    spelled = flat[np.arange(until[-1]) + np.repeat(place[ids] - until[:-1], size[ids])]
    # The leading space is the vocabulary's own.
    used = ends[1:] > ends[:-1]
    spelled = np.delete(spelled, until[ends[:-1][used]])
    offsets = (until[ends] - np.concatenate(([0], np.cumsum(used)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(used), pa.py_buffer(offsets), pa.py_buffer(spelled))


def encoded(documents: DataFrame, vocabulary: PieceVocabulary, cached_bytes: int = CACHED_BYTES,
            decoded_as: str | None = None) -> DataFrame:
    """``documents`` with the piece ids of ``text`` in ``piece_ids``, for texts and words of any length.

    NULL and empty texts have no pieces.  With ``decoded_as``, a column of that
    name holds the text that the ids stand for.  Columns of these names are
    replaced.
    """
    words = stored(segmented(stored(word_counts(documents, vocabulary), "word-counts"), vocabulary), "words")
    arrays, least = _frequent(words, cached_bytes)
    shared, cutter = documents.sparkSession.sparkContext.broadcast(arrays), WordCutter(vocabulary)
    spelling = _flat_spelling(vocabulary)

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = WordTable(*shared.value), SpanHashes()
        for batch in batches:
            keys = batch["text_key"].to_pylist()
            for portion, texts in _portions(batch["text"]):
                signs, ends, first = cutter.cut(texts)
                found = hashes.of(signs, ends[:-1], ends[1:]).view(np.int64)
                rare = np.flatnonzero(~table.find(found)[0])
                text = np.searchsorted(first, rare, "right") - 1 + portion.start
                pairs = list(set(zip(text.tolist(), found[rare].tolist())))
                yield pa.RecordBatch.from_pydict({"text_key": pa.array([keys[t] for t, _ in pairs], pa.string()),
                                                  "hash": pa.array([h for _, h in pairs], pa.int64())})

    kept = [c for c in documents.columns if c not in ("piece_ids", decoded_as)]
    sent = kept if "text" in kept else [*kept, "text"]
    rows = documents.select(F.struct(*sent).alias("row"), F.lit(None).cast("array<struct<hash:long,ids:array<int>>>").alias("rare"))
    if least > 1:
        rare = (documents.select("text", text_key().alias("text_key")).mapInArrow(missing, "text_key string, hash long")
                .distinct().join(words.where(F.col("n") < least), "hash")
                .groupBy("text_key").agg(F.collect_list(F.struct("hash", "ids")).alias("rare")))
        rows = rows.select("row", text_key(F.col("row.text")).alias("text_key")).join(rare, "text_key", "left").select("row", "rare")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = WordTable(*shared.value), SpanHashes()
        for batch in batches:
            for portion, texts in _portions(batch["row"].field(sent.index("text"))):
                part = batch.slice(portion.start, portion.stop - portion.start)
                signs, ends, first = cutter.cut(texts)
                found, place = np.unique(hashes.of(signs, ends[:-1], ends[1:]).view(np.int64), return_inverse=True)
                there, at = table.find(found)
                ids, size = table.taken(at[there])
                if not there.all():
                    listed = part["rare"].flatten()
                    others = WordTable.of(listed.field("hash"), listed.field("ids"))
                    known, at = others.find(found[~there])
                    if not known.all():
                        raise LookupError("a word has no pieces: the documents changed while they were encoded")
                    (more, sizes), frequent = others.taken(at), size
                    size, ids = np.empty(len(found), np.int64), np.concatenate((ids, more))
                    size[there], size[~there] = frequent, sizes
                # The ids of frequent words stand first, then those of rare ones.
                order = np.argsort(~there, kind="stable")
                start = np.empty(len(found), np.int64)
                start[order] = np.cumsum(size[order]) - size[order]
                until = np.concatenate(([0], np.cumsum(size[place])))[first].astype(np.int32)
                ids = _taken(ids, start[place], size[place])
                columns = part["row"].flatten()
                columns = [*columns[:len(kept)], pa.ListArray.from_arrays(until, ids)]
                if decoded_as:
                    columns.append(_spelled_texts(ids, until, *spelling))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType([*(documents.schema[c] for c in kept), StructField("piece_ids", ArrayType(IntegerType())),
                         *([StructField(decoded_as, StringType())] if decoded_as else [])])
    return rows.mapInArrow(encode, schema)


def decoded(piece_ids: str | Column, vocabulary: PieceVocabulary) -> Column:
    """The text that piece ids stand for; unknown pieces become U+2047, broken bytes U+FFFD."""
    spelling = _spelling(vocabulary)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _spelled(x, spelling) for x in ids], dtype=object)

    return decode(piece_ids)


def vocabulary_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, n_pieces, piece_ids, decoded)`` for the landed ``documents``."""
    vocabulary = PieceVocabulary.load(vocabulary_path())
    rows = encoded(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary, decoded_as="decoded")
    return rows.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
