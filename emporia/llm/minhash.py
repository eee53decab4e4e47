"""Near-duplicate documents by the overlap of their word shingles.

One hash of every shingle serves the whole signature (one-permutation
hashing): the hash range is cut into bins, and a bin's value is the lowest hash
in it.  An empty bin borrows from the first bin with a value in a random order
of its own (optimal densification), so that short documents agree bin by bin as
often as their sets overlap.  Documents that agree in a whole band of bins meet
in a bucket.

A bucket does not compare all its pairs.  One member is compared with the
others, a star, and what that links is one group already.  Stars around other
members follow where a bucket still holds several groups.  In the end only
members of different groups are compared: pair by pair in small buckets, and in
larger ones only those that share rare shingles, so that the pairs do not grow
with the square of a bucket.  All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.hashing import SpanHashes, chained
from emporia.llm.storage import stored, text_key
from emporia.sources.feeds import read_table

SHINGLE_WORDS = 2
LEAST_PERCENT = 80
BANDS, BAND_BINS = 50, 6
"""Two documents at 80 % overlap miss each other in all bands once in four million cases."""
STAR = 512
"""So many documents at most are compared with one copy of a star's centre."""
PAIRWISE = 16
"""Buckets with so many members or fewer compare their remaining groups pair by pair."""
_ROWS = 256
_RARITY_BITS = 18


class ShingleSets:
    """Distinct shingles of texts as sorted 64-bit hashes.

    Words end at ASCII white space, A-Z count as a-z.  A text with fewer words
    than a shingle is one shingle; one without words has none.
    """

    def __init__(self, shingle_words: int = SHINGLE_WORDS):
        self.width = shingle_words
        self.hashes = SpanHashes()

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The set of each text; NULL counts as empty."""
        if not len(texts):
            return
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        signs = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        space = (signs == 32) | (signs - np.uint8(9) < 5)
        signs = np.where(signs - np.uint8(65) < 26, signs + np.uint8(32), signs)
        cut = np.zeros(len(signs) + 1, bool)
        cut[ends] = True
        begin = np.flatnonzero(~space & (cut[:-1] | np.concatenate(([True], space[:-1]))))
        end = np.flatnonzero(~space & (cut[1:] | np.concatenate((space[1:], [True])))) + 1
        words = self.hashes.of(signs, begin, end)
        whole = max(len(words) - self.width + 1, 0)
        shingles = chained([words[i:whole + i] for i in range(self.width)])
        for a, b in zip(*(np.searchsorted(begin, e).tolist() for e in (ends[:-1], ends[1:]))):
            if b - a >= self.width:
                found = np.sort(shingles[a:b - self.width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield chained([words[i:i + 1] for i in range(a, b)]) if b > a else words[:0]


class Signatures:
    """Band keys of shingle sets."""

    def __init__(self, bands: int = BANDS, band_bins: int = BAND_BINS):
        self.bands, self.band_bins, self.bins = bands, band_bins, bands * band_bins
        self.starts = np.array([(i << 64) // self.bins for i in range(self.bins)], np.uint64)
        # Each bin's own order of all bins: place[i, j] is where bin i looks at bin j.
        self.place = np.random.default_rng(7).permuted(np.tile(np.arange(self.bins, dtype=np.uint16), (self.bins, 1)), axis=1)

    def lowest(self, shingles: np.ndarray) -> np.ndarray:
        """The value of every bin for a non-empty sorted set."""
        at = np.searchsorted(shingles, self.starts)
        empty = at == np.append(at[1:], len(shingles))
        full = np.flatnonzero(~empty)
        empty = np.flatnonzero(empty)
        if len(empty):
            at[empty] = at[full[self.place[np.ix_(empty, full)].argmin(axis=1)]]
        return shingles[at]

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of band keys for every non-empty set."""
        values = np.array([self.lowest(s) for s in sets], np.uint64).reshape(len(sets), self.bands, self.band_bins)
        band = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), values.shape[:2])
        return chained([band, *np.moveaxis(values, 2, 0)]).view(np.int64)


def signed(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents(doc_id, text)`` with ``text_key, n_shingles, set_key, bands`` in place of the text.

    Documents with equal shingle sets have the same ``set_key``; it is NULL for those without words.
    """
    signatures = Signatures()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleSets(shingle_words)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                sets = list(shingles.of(part["text"]))
                keys = signatures.keys([s for s in sets if len(s)])
                ends = np.cumsum([0, *(signatures.bands * (len(s) > 0) for s in sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(ends, keys.ravel())],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        sign, f"doc_id {kind}, text_key string, n_shingles long, set_key binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts overlap by ``least_percent`` of their shingles.

    ``texts(node, text)`` holds each node once or more often.  A text is sent
    to the stars it belongs to; stars are cut into pieces of about ``STAR``
    members, each with a copy of the centre, so that no task gets a large one
    whole, and only the centre's set is held.
    """
    sizes = pairs.groupBy("a").agg(F.count("*").alias("n"))
    placed = stored(pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / STAR)).alias("piece")), "stars")
    centres = placed.select("a", "piece").distinct().select("a", "piece", F.lit(None).cast("long").alias("b"), F.col("a").alias("node"))
    rows = centres.unionByName(placed.withColumn("node", F.col("b"))).join(texts, "node").select("a", "piece", "b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, centre = ShingleSets(shingle_words), np.zeros(0, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part, linked = batch.slice(at, _ROWS), []
                for b, found in zip(part["b"].to_pylist(), shingles.of(part["text"])):
                    if b is None:
                        centre = found
                        linked.append(False)
                        continue
                    place = np.searchsorted(centre, found)
                    both = int((centre[np.minimum(place, len(centre) - 1)] == found).sum())
                    linked.append(100 * both >= least_percent * (len(centre) + len(found) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ordered = rows.repartition("a", "piece").sortWithinPartitions("a", "piece", F.asc_nulls_first("b"))
    return ordered.mapInArrow(compare, "a long, b long")


def _size_class(n: np.ndarray | int) -> np.ndarray:
    """A number for each range of set sizes; a range is at most a sixteenth of its sizes wide."""
    shift = np.maximum(np.floor(np.log2(np.maximum(n, 1))).astype(np.int64) - 4, 0)
    return shift * 64 + (n >> shift)


def sharing_rare_shingles(nodes: DataFrame, texts: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may overlap by ``least_percent``, from ``nodes(node, root, outside)``.

    Looks for pairs of different roots of which one node is ``outside``.  With
    shingles in one order for all sets, rare ones first, two sets that overlap
    enough share one early in both: those behind the first that they share must
    suffice for the overlap.  Copies with many edits of their own have no such
    shingle in common, however many there are.  Rarity is counted in a table of
    fixed size; it affects the number of pairs, never whether one is found.
    """
    rows = texts.join(nodes, "node").select("node", "root", "outside", "text")
    bits = np.uint64(64 - _RARITY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, total = ShingleSets(shingle_words), np.zeros(1 << _RARITY_BITS, np.int64)
        for batch in batches:
            for found in shingles.of(batch["text"]):
                np.add.at(total, found >> bits, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "n": total[used]})

    counts = rows.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(1 << _RARITY_BITS, np.int64)
    common[counts["place"]] = counts["n"]
    shared = nodes.sparkSession.sparkContext.broadcast(common)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, common = ShingleSets(shingle_words), shared.value
        for batch in batches:
            for node, root, outside, found in zip(*(batch[c].to_pylist() for c in ("node", "root", "outside")), shingles.of(batch["text"])):
                n = len(found)
                least = -(-n * least_percent // 100)
                ordered = found[np.lexsort((found, common[found >> bits]))][:n - least + 1].view(np.int64)
                sought = [(False, int(_size_class(n)), len(ordered))]
                if outside:
                    # The larger the other set, the earlier the shared shingle must come.
                    sizes = np.arange(least, n * 100 // least_percent + 1)
                    classes, first = np.unique(_size_class(sizes), return_index=True)
                    needed = -(-least_percent * (n + sizes[first]) // (100 + least_percent))
                    sought += [(True, int(c), int(k)) for c, k in zip(classes, n - needed + 1) if k > 0]
                size = [k for _, _, k in sought]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate([ordered[:k] for k in size]), "place": np.concatenate([np.arange(k) for k in size]),
                    "sizes": np.repeat([c for _, c, _ in sought], size), "seeks": np.repeat([x for x, _, _ in sought], size),
                    "node": np.full(sum(size), node), "root": np.full(sum(size), root), "n": np.full(sum(size), n)})

    marks = stored(rows.mapInArrow(early, "shingle long, place long, sizes long, seeks boolean, node long, root long, n long"),
                   "early-shingles")
    one, other = marks.where("seeks").alias("x"), marks.where("not seeks").alias("y")
    behind = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    enough = behind * (100 + least_percent) >= (F.col("x.n") + F.col("y.n")) * least_percent
    return one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.sizes") == F.col("y.sizes"))
                    & (F.col("x.root") != F.col("y.root")) & enough).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root)`` after ``links(a, b)`` have joined some of the groups in ``roots(node, root)``."""
    a, b = (roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    groups = connected_components(links.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return stored(roots.join(groups.select(F.col("node").alias("root"), F.col("root").alias("joined")), "root", "left").select(
        "node", F.coalesce("joined", "root").alias("root")), "groups")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(key, node, n_shingles)`` for each of ``nodes(node, n_shingles, bands)`` in each bucket that it shares with others.

    Most keys have one member.  Counting them first and joining the counts
    would combine next to nothing and shuffle every key twice.
    """
    members = F.count("*").over(Window.partitionBy("key"))
    probes = nodes.select(F.explode("bands").alias("key"), "node", "n_shingles")
    return probes.withColumn("n", members).where("n > 1").drop("n")


def _linked(nodes: DataFrame, documents: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """``(node, root)`` for those of the distinct sets ``nodes(node, first, n_shingles, bands)`` that share a bucket."""
    met = stored(shared_buckets(nodes), "buckets")
    roots = stored(met.select("node", F.col("node").alias("root")).distinct(), "groups")
    names = nodes.join(roots, "node", "left_semi").select("node", "first.*")
    rows = documents.select("text", F.col("doc_id").alias("own_id"), text_key().alias("own_key"))
    texts = stored(rows.join(names, rows["own_id"].eqNullSafe(names["doc_id"]) & (rows["own_key"] == names["text_key"]))
                   .select("node", "text"), "bucket-texts")

    def near(a: str, b: str) -> F.Column:
        """Sets of too different sizes cannot overlap enough."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * least_percent

    first = left = turn = 0
    while True:
        # Buckets within one group are done; in the others, a new centre is compared with the members of other groups.
        grouped = met.join(roots, "node")
        centre = F.min_by(F.struct("node", "n_shingles", "root"), F.struct(F.xxhash64("node", F.lit(turn)), "node"))
        mixed = grouped.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"),
                                           centre.alias("centre")).where("low != high")
        met = stored(grouped.join(mixed.select("key", "size", "centre"), "key").withColumn(
            "outside", F.col("root") != F.col("centre.root")), "mixed-buckets")
        outside = met.where("outside")
        found = outside.agg(F.count("*").alias("n"), F.sum(F.when(F.col("size") > PAIRWISE, F.col("size"))).alias("pairs")).first()
        # Stars go on as long as they join groups fast, unless large buckets have so few pairs left that a further star costs more.
        if turn and ((found["pairs"] or 0) <= first or found["n"] * 2 > left):
            break
        pairs = outside.where(near("n_shingles", "centre.n_shingles")).select(
            F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()
        roots = _joined(roots, stored(confirmed(pairs, texts, shingle_words, least_percent), "links"))
        met, left, turn = met.select("key", "node", "n_shingles"), found["n"], turn + 1
        first = first or left
    # Two members of different groups are never both in their bucket's largest one.
    groups = met.groupBy("key", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    met = stored(met.join(largest, "key").select("key", "node", "n_shingles", "root", "size", (F.col("root") != F.col("largest")).alias("outside")),
                 "remaining-buckets")
    small = met.where(F.col("size") <= PAIRWISE)
    others = small.where("outside").select("key", F.col("node").alias("other"), F.col("n_shingles").alias("n_other"), F.col("root").alias("other_root"))
    pairs = others.join(small, "key").where((F.col("root") != F.col("other_root")) & near("n_shingles", "n_other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    apart = met.where(F.col("size") > PAIRWISE).groupBy("node").agg(F.first("root").alias("root"), F.max("outside").alias("outside"))
    rest = pairs.union(sharing_rare_shingles(apart, texts, shingle_words, least_percent)).distinct()
    return _joined(roots, stored(confirmed(rest, texts, shingle_words, least_percent), "links"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the lowest ``doc_id`` reachable over links, the row's
    own included; ``kept`` marks the rows that have it.  NULL texts and texts
    without words are linked with nothing.  Rows without a ``doc_id`` take part
    but cannot name a component and are not kept.  Repeated rows stay repeated,
    further columns are ignored, and texts may have any length.
    ``least_percent`` is meant for 80 and more: the bands are laid out for that.
    """
    documents = documents.select("doc_id", "text")
    marked = stored(signed(documents, shingle_words), "signatures")
    # Equal sets are one node.  Its number is stored with it, so that it stays the same when tasks run again.
    nodes = stored(marked.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    roots = _linked(nodes, documents, shingle_words, least_percent)
    placed = stored(nodes.select("set_key", "node", "first.doc_id").join(roots, "node", "left").select(
        "set_key", F.col("doc_id").alias("first_id"), F.coalesce("root", "node").alias("root")), "placed-sets")
    names = placed.groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = stored(placed.join(names, "root").select("set_key", "lowest"), "components")
    return marked.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """The groups of overlapping texts among the landed ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
