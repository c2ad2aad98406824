"""Joins documents whose sets of word n-grams are alike (Jaccard similarity), by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from relaytide.llm.text import words

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 96
CACHED_WORDS = 100_000
SHARD_GRAMS = 1_000_000
FILTER_BITS = 25
BLOCK_TEXTS = 256
BLOCK_GRAMS = 1_000_000
SLAB = 4096
SMALL_TASKS = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows that let a pair at the threshold share a band with the wanted probability.

    Among the choices within ``most`` hash functions, the one with most rows has the fewest chance candidates.
    """
    choices = [(math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows) for rows in range(1, 33)]
    return max((c for c in choices if c[0] * c[1] <= most), key=lambda c: c[1], default=choices[0])


class WordHashes(dict):
    """64-bit hashes of words, kept for the life of a Python worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def grams(text: str | None, n: int) -> np.ndarray:
    """A 64-bit hash for each n-gram of words; a text of fewer words is one n-gram, one without words has none."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    ids = np.pad(ids, (0, max(0, n - len(ids))))
    value = np.zeros(len(ids) - n + 1, np.uint64)
    for j in range(n):
        value = (value ^ ids[j:j + len(value)]) * MIX
        value ^= value >> np.uint64(29)
    return value


def signatures(texts: Iterable[str | None], n: int, bands: int, rows: int) -> list[np.ndarray | None]:
    """The band hashes of each text, None for texts without words. Work is done on a million n-grams at a time."""
    seeds = np.random.default_rng(11).integers(1, 2**63, (2, bands * rows), np.uint64)
    out: list[np.ndarray | None] = []
    shard: list[np.ndarray] = []
    places: list[int] = []

    def flush() -> None:
        if not shard:
            return
        flat = np.concatenate(shard)
        starts = np.cumsum([0] + [len(g) for g in shard[:-1]])
        keys = np.zeros((len(shard), bands), np.uint64)
        for k in range(bands * rows):
            least = np.minimum.reduceat((flat ^ seeds[0, k]) * (seeds[1, k] | np.uint64(1)), starts)
            band = keys[:, k // rows]
            band ^= least + np.uint64(k)
            band *= MIX
            band ^= band >> np.uint64(32)
        for i, key in zip(places, keys.view(np.int64)):
            out[i] = key
        shard.clear()
        places.clear()

    size = 0
    for text in texts:
        found = grams(text, n)
        if len(found):
            places.append(len(out))
            shard.append(found)
            size += len(found)
        out.append(None)
        if size >= SHARD_GRAMS:
            flush()
            size = 0
    flush()
    return out


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node) of every linked node but the roots themselves.

    ``links`` has two columns of node numbers. Nodes are moved to ever smaller neighbours until all of a
    component hang on its root; each round is a few joins, checkpointed, however large a component is.
    """
    edges = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now


def _fingerprint(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _row_mark(fingerprint: Column, key: Column) -> Column:
    """Tells rows apart by text and key in one column that is never null."""
    return F.concat(fingerprint, F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit("")).cast("binary"))


def _likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``likely``: true if their ``print`` is in ``wanted``, and for a few others.

    A bitmap of hashed prints, 4 MB at most, goes to every task. The texts of all other rows then need no
    shuffle for an exact join.
    """
    place = F.pmod(F.xxhash64("print"), F.lit(1 << FILTER_BITS))
    part, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    bitmap = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.col("bits").substr((F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (place % 8 + 1).cast("int"))
    return rows.withColumn("part", part).join(F.broadcast(bitmap), "part", "left").select(
        *rows.columns, F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False)).alias("likely"))


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``id``, ``leader``): every text of a band with the one that shares most bands with most texts.

    That one is the likeliest origin of a group of near copies, and so is close to more of them than others are.
    """
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = members.join(shared, "band").checkpoint()
    members = members.join(members.groupBy("id").agg(F.sum("n").alias("met")), "id")
    leaders = members.groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("leader"))
    return members.join(leaders, "band").where("id <> leader").select("id", "leader").distinct().checkpoint()


def _compare(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Each pair with the exact verdict ``linked``, the sizes of both sets, what they share, and ``id``'s ``own`` n-grams."""
    sides = pairs.join(sets.toDF("id", "of_id"), "id").join(sets.toDF("leader", "of_leader"), "leader")
    sides = sides.select("id", "leader", F.size("of_id").alias("size"), F.size("of_leader").alias("leader_size"),
                         F.array_except("of_id", "of_leader").alias("own"))
    shared = F.col("size") - F.size("own")
    return sides.select("*", shared.alias("shared"),
                        (shared >= threshold * (F.col("size") + F.col("leader_size") - shared)).alias("linked"))


def _rarest(placed: DataFrame, threshold: float) -> DataFrame:
    """For each text the rarest of its ``own`` n-grams under the same leader, as many as a search for partners needs.

    Two similar texts of sizes a <= b share at least 2t/(1+t) of a and t of b. What the leader can't account for
    must be among their own n-grams, so with these in one order a few of the first have to meet: ``early`` ones
    are enough for the smaller text of a pair. Rare ones come first, so a passage common to many texts is left out.
    """
    own = placed.select("leader", "id", "root", "root_is_leaders", "size", "shared", F.explode("own").alias("gram"))
    known = own.groupBy("leader", "gram").agg(F.count(F.lit(1)).alias("n"), F.min("root_is_leaders").alias("inside"))
    place = F.row_number().over(Window.partitionBy("leader", "id").orderBy("n", "gram"))

    def enough(share: float) -> Column:
        needed = F.greatest(F.ceil(share * F.col("size") - F.col("shared") - 1e-6), F.lit(1))
        return F.col("place") <= F.col("size") - F.col("shared") - needed + 1
    return own.join(known, ["leader", "gram"]).withColumn("place", place).where(
        enough(threshold) & (F.col("n") > 1) & ~F.col("inside")).withColumn("early", enough(2 * threshold / (1 + threshold)))


def _pairs_across(compared: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts that met the same leader, are of different classes, and may still be similar.

    What two texts share lies inside the leader's set or outside it. If the part inside can't reach the
    threshold, which the sizes tell, they must share n-grams that the leader lacks, and then some of the rarest
    of these are common to both. So a group of near copies isn't compared pair by pair.
    """
    placed = compared.join(roots.toDF("id", "root"), "id", "left").join(roots.toDF("leader", "leader_root"), "leader", "left").select(
        "leader", "id", "size", "leader_size", "shared", "own", F.coalesce("root", "id").alias("root"),
        (F.coalesce("root", "id") == F.coalesce("leader_root", "leader")).alias("root_is_leaders")).checkpoint()
    # The leader is not similar to a text outside its class, so only a smaller set can match inside it.
    within = placed.where(F.col("shared") >= threshold * F.col("size"))
    a, b = within.where(~F.col("root_is_leaders")).alias("a"), within.where("size < leader_size").alias("b")
    inside = F.least("a.shared", "b.shared")
    smaller = a.join(b, (F.col("a.leader") == F.col("b.leader")) & (F.col("a.root") != F.col("b.root"))
                     & (inside >= threshold * (F.col("a.size") + F.col("b.size") - inside)))

    rarest = _rarest(placed, threshold).checkpoint()
    a, b = rarest.where(~F.col("root_is_leaders")).alias("a"), rarest.alias("b")
    most = inside + F.least(F.col("a.size") - F.col("a.shared"), F.col("b.size") - F.col("b.shared"))
    beyond = a.join(b, (F.col("a.leader") == F.col("b.leader")) & (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") != F.col("b.root"))
                    & (F.col("a.early") | (F.col("a.size") > F.col("b.size"))) & (F.col("b.early") | (F.col("b.size") > F.col("a.size")))
                    & (most >= threshold * (F.col("a.size") + F.col("b.size") - most)))
    ids = [F.greatest("a.id", "b.id").alias("id"), F.least("a.id", "b.id").alias("leader")]
    return smaller.select(*ids).union(beyond.select(*ids)).distinct()


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM,
                  threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """The classes of similar texts, and the n-gram sets (``id``, ``grams``) of all texts that have a partner.

    The first table has one row per distinct text: ``id``, ``print`` (MD5), ``first`` (its least key), ``copies``,
    ``class`` with its least key ``class_key`` and its number of ``texts``, and ``leads``. Texts are linked when
    the Jaccard similarity of their n-gram sets reaches ``threshold``; linked texts share a class, whose number
    means nothing beyond that, and the one with the least key leads it.

    Equal texts are joined first. Texts that share a band meet by shuffle on the band's hash, and each is
    compared with one leader of the band, so a group of thousands of near copies needs thousands of comparisons
    and not all pairs. Texts that stay outside their leader's class are then compared with those others under
    the same leader that they can still be similar to, so no link between classes is missed.
    """
    bands, rows = choose_bands(threshold, recall)

    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series(signatures(texts, n, bands, rows), dtype=object)

    def gram_set(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(grams(t, n)).view(np.int64) for t in texts], dtype=object)

    signed = docs.select(F.col(key).alias("key"), _fingerprint(text).alias("print"),
                         F.pandas_udf(sign, "array<bigint>")(F.col(text)).alias("bands"))
    texts = signed.groupBy("print").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"),
                                        F.first("bands").alias("bands"))
    texts = texts.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    pairs = _star_pairs(texts.select("id", F.explode("bands").alias("band")))
    met = pairs.select(F.explode(F.array("id", "leader")).alias("id")).distinct().join(
        texts.select("id", "print", "first"), "id").checkpoint()
    held = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), _fingerprint(text).alias("print"))
    held = _likely_in(held, met).where("likely").join(met, (held["print"] == met["print"]) & held["key"].eqNullSafe(met["first"])).select("id", "text")
    sets = held.dropDuplicates(["id"]).select("id", F.pandas_udf(gram_set, "array<bigint>")("text").alias("grams")).checkpoint()

    compared = _compare(pairs, sets, threshold).checkpoint()
    links = compared.where("linked").select("id", "leader")
    roots = components(links)
    across = _pairs_across(compared, roots, threshold)
    more = _compare(across, sets, threshold).where("linked").select("id", "leader").checkpoint()
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links)

    classed = texts.drop("bands").join(roots.toDF("id", "root"), "id", "left").select(
        "id", "print", "first", "copies", F.coalesce("root", "id").alias("class")).checkpoint()
    leading = classed.groupBy("class").agg(F.min(F.struct(F.col("first").isNull(), "first", "id")).alias("least"), F.count(F.lit(1)).alias("texts"))
    return classed.join(leading, "class").select(
        "id", "print", "first", "copies", "class", F.col("least")["first"].alias("class_key"), "texts",
        (F.col("least")["id"] == F.col("id")).alias("leads")), sets


def linked_counts(sizes: np.ndarray, grams: np.ndarray, split: int, threshold: float) -> np.ndarray:
    """For each text the number of others similar to it; with ``split``, only pairs across that place count.

    ``grams`` holds the sets one after the other. What each pair shares is a matrix product over the n-grams
    that occur more than once, some thousands of them at a time.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, place, often = np.unique(grams, return_inverse=True, return_counts=True)
    number = np.cumsum(often > 1) - 1
    common = often[place] > 1
    owner, place = owner[common], number[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((split or len(sizes), len(sizes) - split), np.float64)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, SLAB):
        a, b = np.searchsorted(place, (start, start + SLAB))
        held = np.zeros((len(sizes), int(place[b - 1]) - start + 1), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        shared += held[:split or None] @ held[split:].T
    linked = shared >= threshold * (sizes[:split or None, None] + sizes[None, split:] - shared)
    if split:
        return np.concatenate([linked.sum(1), linked.sum(0)])
    np.fill_diagonal(linked, False)
    return linked.sum(1)


def _deal(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The texts of all classes of several, with the number of ``blocks`` over which their class is dealt.

    A block holds up to 256 texts, fewer where the longest text of its class is so long that they would not fit.
    """
    members = classes.where("texts > 1").select("id", "class", "texts").join(sets, "id").withColumn("size", F.size("grams"))
    longest = members.groupBy("class").agg(F.max("size").alias("most"))
    per_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TEXTS), F.floor(F.lit(BLOCK_GRAMS) / F.greatest("most", F.lit(1)))))
    return members.join(longest, "class").withColumn("blocks", F.ceil(F.col("texts") / per_block)).drop("most")


def count_links(classes: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``id`` and ``links``, the exact number of similar texts, for every text of a class of several.

    Similar texts are always of one class, so all pairs of a class are compared. A large class is dealt over
    blocks of about 256 texts, and each pair of blocks is compared on its own; small classes share tasks.
    """
    blocks = _deal(classes, sets).groupBy("class", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "size", "grams")).alias("m")).select(
        "class", "blocks", "block", F.col("m.id").alias("ids"), F.col("m.size").alias("sizes"), F.flatten("m.grams").alias("grams"))
    pairs = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")).select(
        "class", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "ids", "sizes", "grams",
        F.when(F.col("blocks") > 1, F.xxhash64("class", F.least("block", "other"), F.greatest("block", "other"))).otherwise(
            F.pmod(F.xxhash64("class"), F.lit(SMALL_TASKS))).alias("task"))

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        ids, links = [], []
        for (_, a, b), rows in frame.groupby(["class", "a", "b"]):
            if a != b and len(rows) < 2:  # the other block is empty
                continue
            ids.extend(rows["ids"])
            links.append(linked_counts(np.concatenate(rows["sizes"].tolist()), np.concatenate(rows["grams"].tolist()),
                                       len(rows["ids"].iloc[0]) if a != b else 0, threshold))
        return pd.DataFrame({"id": np.concatenate(ids) if ids else [], "links": np.concatenate(links) if links else []}).astype("int64")
    return pairs.groupBy("task").applyInPandas(compared, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """For every document: ``key``, ``class_id`` (least key of its class), ``n_links``, ``n_copies``.

    ``n_links`` counts the other distinct texts that are similar to the document's text, ``n_copies`` the other
    documents with exactly its text. Null and empty texts are copies of each other; texts without words
    are linked to nothing else. Repeated rows give repeated results.
    """
    classes, sets = similar_texts(docs, key, text, **options)
    classes = classes.checkpoint()
    classes = classes.join(count_links(classes, sets, options.get("threshold", THRESHOLD)), "id", "left")
    return docs.select(F.col(key), _fingerprint(text).alias("print")).join(classes, "print").select(
        F.col(key), F.col("class_key").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class of :func:`join_similar`, that with the least key, with its columns unchanged."""
    classes = similar_texts(docs, key, text, **options)[0].checkpoint()
    rows = docs.select(F.struct("*").alias("row"), _fingerprint(text).alias("print"), F.col(key).alias("key"))
    rows = _likely_in(rows, classes.where("copies > 1 or texts > 1").select("print"))
    kept = classes.where("leads").select(_row_mark(F.col("print"), F.col("first")).alias("mark"))
    # Texts without a partner stay where they are. Both steps for the others need them dealt by the same column,
    # so these are shuffled once.
    others = rows.where("likely").withColumn("mark", _row_mark(F.col("print"), F.col("key")))
    others = others.join(kept, "mark", "left_semi").dropDuplicates(["mark"])
    return rows.where("not likely").select("row.*").union(others.select("row.*"))
