"""Group documents whose sets of word shingles overlap, by an exact grouped prefix join.

Shingles are put in one order for all documents, the most common ones last.  Two sets can
only be similar enough if the first few shingles of each, their prefixes, have one in
common.  The join works on few rows:

1. Documents with the same set become one, and sets with the same prefix and size one group.
2. Groups are indexed by the shingles of their prefixes; shingles of a single group are dropped.
3. In every list of the index, groups of like size are compared with the most typical of them, and
   the members of a group with its first member.  That joins most copies into components.
4. Only pairs in different components are left to compare.  They are formed between the
   components of a list if sizes and places in the order allow, expanded to their members and verified.

Before a pair is verified by its whole sets, short sketches of both rule out most pairs that are
not similar, so that few whole sets are moved.

So no link between components is missed, while a list of many copies of one text costs a
comparison for each copy, not for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.components import components
from costlens.llm.hashing import SpanHashes, mix
from costlens.llm.storage import keep, portions

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(range(256)).lower()
_ODD = np.uint64(0xD6E8FEB86659FD93)
#: Most shingles that are sent to every task as common ones (10 bytes each).
MOST_COMMON = 1 << 19
#: A shingle that is counted this often is common.
COMMON_FROM = 8
#: Size of the bitmap of document ids that is sent to every task.
ID_BITS = 1 << 21
#: Bits of a set's sketch, a power of two; sets of up to about three times as many shingles are told apart by it.
SKETCH_BITS = 1 << 11
#: Shingles before a shared one that are looked at to see whether two texts have met already.
EARLIER = 4


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different ``words``-word shingles; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode().translate(_LOWER), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    each, width = SpanHashes(data).of(starts, ends), min(words, len(starts))
    out = each[: len(each) - width + 1].copy()
    for i in range(1, width):
        out *= _ODD
        out += each[i : i + len(out)]
    return distinct(mix(out))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` parts of the hash range holds an odd number of the shingles, in 64-bit words.

    What two sets share cancels out: their sketches differ in at most as many bits as the sets in shingles.
    """
    part = (shingles >> np.uint64(65 - SKETCH_BITS.bit_length())).astype("i8")
    return np.packbits((np.bincount(part, minlength=SKETCH_BITS) & 1).astype(bool)).view("i8")


def _common_shingles(rows: DataFrame, words: int, percent: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and how common each is.  Any such order keeps the join exact; a true one keeps it fast.

    Prefixes mostly hold the smallest shingles of a text.  These are all counted, others only where a
    portion of the texts has them several times, so that a passage which is spread thinly over many
    texts is found however many portions there are.
    """
    smallest = np.uint64(min((100 - percent) * 3, 200) * ((1 << 64) - 1) // 200)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = [shingle_set(t, words) for t in batch["text"]]
            shingles, n = np.unique(np.concatenate(sets), return_counts=True)
            told = (n > 2) | (shingles <= smallest)
            yield pd.DataFrame({"shingle": shingles.view("i8")[told], "n": n[told]})

    counts = rows.select("text").mapInPandas(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    step = F.floor(F.log2("n") * 8).cast("int").alias("step")
    counts = keep(counts.where(F.col("n") >= COMMON_FROM).select("shingle", step), "common")
    left, least = most, None
    by_count = counts.groupBy("step").count().orderBy(F.desc("step")).collect()  # some hundred rows
    for step, n in by_count:
        if (left := left - n) < 0:
            break
        least = step
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int16)
    found = counts.where(F.col("step") >= least).toPandas()
    shingles = found["shingle"].to_numpy("i8").view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["step"].to_numpy(np.int16)[order]


def _prefixes(rows: DataFrame, words: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: a 64-bit digest of its set, the set's size, sketch and prefix, and a digest of size and prefix.

    Of documents with the same prefix and size, a task gives the prefix once and else null, so that
    many copies of a text do not make its shingles hot.
    """
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def prefix(found: np.ndarray) -> np.ndarray:
        (often, steps), length = shared.value, len(found) - -(-percent * len(found) // 100) + 1
        if not len(often) or not len(found):
            return found[: min(length, len(found))]
        at = np.minimum(np.searchsorted(often, found), len(often) - 1)
        return found[np.argsort(np.where(often[at] == found, steps[at], -1), kind="stable")[:length]]

    def prefixed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given: set[int] = set()
        for batch in portions(batches):
            sets = [shingle_set(text, words) for text in batch["text"]]
            prefixes = [prefix(x) for x in sets]
            groups = [digest(np.append(p, np.uint64(len(x)))) for p, x in zip(prefixes, sets, strict=True)]
            new = []
            for group in groups:
                new.append(group not in given)
                given.add(group)
            yield pd.DataFrame({
                "id": batch["id"],
                "set": [digest(x) for x in sets],
                "size": [len(x) for x in sets],
                "sketch": pd.Series([sketch(x) for x in sets], batch.index, object),
                "group": groups,
                "prefix": pd.Series([x.view("i8") if is_new else None for x, is_new in zip(prefixes, new, strict=True)], batch.index, object),
            })

    return rows.mapInPandas(prefixed, "id long, set long, size long, sketch array<long>, group long, prefix array<long>")


def digest(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _shingles(rows: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """The whole sets in ``wanted`` (id, set), made anew from the documents with these ids.

    A bitmap of fixed size, which may let others pass, spares most other texts the work.
    """
    bits = np.zeros(ID_BITS, bool)
    bits[wanted.select(F.pmod("id", F.lit(ID_BITS)).alias("bit")).distinct().toPandas()["bit"].to_numpy("i8")] = True
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in portions(batches):
            sets = [shingle_set(text, words) for text in batch["text"][bits[batch["id"].to_numpy("i8") % ID_BITS]]]
            yield pd.DataFrame({"set": [digest(x) for x in sets], "shingles": pd.Series([x.view("i8") for x in sets], dtype=object)})

    found = rows.where("id is not null").mapInPandas(shingled, "set long, shingles array<long>")
    return keep(found.join(wanted.select("set"), "set").dropDuplicates(["set"]), "shingles")


def _not_ruled_out(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets ``a``, ``b`` that may be similar by their sketches; no similar pair is lost."""
    side = lambda c: members.select(F.col("set").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    close = differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")


def _verified(pairs: DataFrame, rows: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets ``a``, ``b`` that are similar."""

    both = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    similar = both * (100 + percent) >= (F.size("set_a").cast("long") + F.size("set_b")) * percent
    pairs = keep(_not_ruled_out(pairs, members, percent), "pairs")
    wanted = members.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set").select("id", "set")
    sets = _shingles(rows, words, keep(wanted, "wanted"))
    side = lambda c: sets.select(F.col("set").alias(c), F.col("shingles").alias(f"set_{c}"))
    return keep(pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b"), "links")


def _may_be_similar(a: Column, b: Column, common: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can be similar if their prefixes have ``common`` shingles in common.

    Beyond the prefix that ends first in the common order, at most that set's rest can be shared.
    """
    rest = lambda size: F.ceil(size * percent / 100) - 1
    sizes_fit = (a * 100 >= b * percent) & (b * 100 >= a * percent)
    return sizes_fit & ((common + F.greatest(rest(a), rest(b))) * (100 + percent) >= (a + b) * percent)


def _reach(least: Column, low_a: Column, high_a: Column, low_b: Column, high_b: Column, percent: int) -> Column:
    """Whether sets with sizes in these ranges can be similar if they meet in a shingle with ``least`` shingles from it on.

    The first shingle that two sets have in common has all others behind it in both sets, so the
    shorter rest bounds what they share.  Where a text's own shingles come first, this tells texts
    apart that are nearly similar, before a pair of them is formed.
    """
    return (high_a * 100 >= low_b * percent) & (high_b * 100 >= low_a * percent) & (least * (100 + percent) >= (low_a + low_b) * percent)


def _first_pairs(index: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each group with the most typical one of its lists; each member with the first of its group.

    The lists are split by size into overlapping steps, so that groups of like size meet.  A group
    is typical if its shingles are in long lists: most copies are similar to the text that they
    were made from, but often not to each other.
    """
    place = F.log("size") / float(np.log(100 / percent))
    lists = index.withColumn("step", F.explode(F.array(F.floor(place) * 2, F.floor(place + 0.5) * 2 + 1)))
    lengths = lists.groupBy("shingle", "step").agg(F.count("*").alias("length")).where("length > 1")
    lists = keep(lists.join(lengths, ["shingle", "step"]), "lists")
    typical = lists.groupBy("group").agg(F.sum("length").alias("weight"))
    first = lists.join(typical, "group").groupBy("shingle", "step").agg(F.max(F.struct("weight", "group", "size")).alias("first"))
    between = (
        lists.join(first, ["shingle", "step"]).where("group <> first.group")
        .select("shingle", "group", "size", "first").distinct()
        .groupBy("group", "size", "first").agg(F.count("*").alias("common"))
        .where(_may_be_similar(F.col("size"), F.col("first.size"), F.col("common"), percent))
        .select("group", F.col("first.group").alias("other"))
    )
    head = lambda group, c: members.groupBy("group").agg(F.min("set").alias(c)).withColumnRenamed("group", group)
    within = members.join(head("group", "b"), "group").select(F.col("set").alias("a"), "b").where("a <> b")
    return between.join(head("group", "a"), "group").join(head("other", "b"), "other").select("a", "b").union(within)


def _with_earlier(lists: DataFrame) -> DataFrame:
    """Adds ``earlier``: the last few shingles before this one that the group has in ``lists``.

    Texts that are nearly similar meet in most shingles of their prefixes.  Two that meet in an
    earlier one too need not be paired again, and the first shingle where they meet has none before it.
    """
    before = Window.partitionBy("group", "part").orderBy(F.desc("rest"))
    return lists.withColumn("earlier", F.array_compact(F.array(*(F.lag("shingle", n).over(before) for n in range(1, EARLIER + 1)))))


def _other_pairs(index: DataFrame, members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that may be similar and are not connected yet."""
    placed = members.join(joined.withColumnRenamed("id", "set"), "set", "left")
    placed = keep(placed.select("set", "group", "size", F.coalesce("component_id", "set").alias("part")), "placed")
    parts = placed.select("group", "part").distinct()
    lists = index.join(parts, "group")
    mixed = lists.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    lists = keep(_with_earlier(lists.join(mixed, "shingle")), "mixed-lists")
    # What all groups of a part have earlier is only told where there is one group.
    shared = F.when(F.count("*") == 1, F.any_value("earlier")).otherwise(F.array().cast("array<long>"))
    ranges = lists.groupBy("shingle", "part").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("rest").alias("rest"), shared.alias("earlier")
    )
    ends = lambda c: ranges.select("shingle", *(F.col(x).alias(f"{x}_{c}") for x in ("part", "low", "high", "rest", "earlier")))
    side = lambda c: lists.select("shingle", *(F.col(x).alias(f"{x}_{c}") for x in ("part", "group", "size", "rest", "earlier")))
    is_first = ~F.arrays_overlap("earlier_a", "earlier_b")
    rest, size_a, size_b = F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
    parts_meet = (F.col("part_a") < F.col("part_b")) & _reach(rest, *(F.col(x) for x in ("low_a", "high_a", "low_b", "high_b")), percent)
    met = ends("a").join(ends("b"), "shingle").where(parts_meet & is_first)
    met = met.select("shingle", "part_a", "part_b", "low_b", "high_b", F.col("rest_b").alias("most_b"), F.col("earlier_b").alias("all_b"))
    group_meets_part = _reach(F.least("rest_a", "most_b"), size_a, size_a, F.col("low_b"), F.col("high_b"), percent) & ~F.arrays_overlap("earlier_a", "all_b")
    between = (
        met.join(side("a"), ["shingle", "part_a"]).where(group_meets_part).join(side("b"), ["shingle", "part_b"])
        .where(_reach(rest, size_a, size_a, size_b, size_b, percent) & is_first)
        .select("group_a", "part_a", "group_b", "part_b").distinct()
    )
    several = parts.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("group")
    inside = parts.join(several, "group")
    half = lambda c: inside.select("group", F.col("part").alias(f"part_{c}"))
    within = half("a").join(half("b"), "group").where("part_a < part_b")
    within = within.select(F.col("group").alias("group_a"), "part_a", F.col("group").alias("group_b"), "part_b")
    member = lambda c: placed.select(F.col("group").alias(f"group_{c}"), F.col("part").alias(f"part_{c}"), F.col("set").alias(c))
    pairs = between.union(within).join(member("a"), ["group_a", "part_a"]).join(member("b"), ["group_b", "part_b"])
    return pairs.select("a", "b").distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id``.

    Words are what white space of ASCII separates, with A-Z in lower case.  Two documents are
    linked if ``100 * intersection >= percent * union`` of their sets of different shingles;
    ``component_id`` is the smallest id reachable by links.  A text of fewer words is one
    shingle.  A null text, or one without words, has no shingles and is linked with nothing.
    Rows that repeat an id are separate documents that share the id.  A row whose id is null
    is linked with nothing.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = keep(_prefixes(rows, words, percent, _common_shingles(rows, words, percent, MOST_COMMON)), "prefixes")
    full = found.where("size > 0 and id is not null")
    members = keep(full.groupBy("set", "group", "size").agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch")), "members")

    postings = found.where("size > 0").select(F.posexplode("prefix").alias("place", "shingle"), "group", "size")
    postings = postings.select("shingle", "group", "size", (F.col("size") - F.col("place")).alias("rest"))
    everywhere = Window.partitionBy("shingle")
    shared = postings.select("*", F.min("group").over(everywhere).alias("low"), F.max("group").over(everywhere).alias("high")).where("low < high")
    index = keep(shared.drop("low", "high").distinct(), "index")

    links = _verified(_first_pairs(index, members, percent), rows, members, words, percent)
    others = _other_pairs(index, members, components(links), percent)
    joined = components(links.union(_verified(others, rows, members, words, percent)))

    placed = members.join(joined.withColumnRenamed("id", "set"), "set", "left").select("set", "id", F.coalesce("component_id", "set").alias("part"))
    smallest = placed.groupBy("part").agg(F.min("id").alias("smallest"))
    by_set = keep(placed.join(smallest, "part").select("set", "smallest"), "placed-sets")
    linked = F.when(F.col("size") > 0, F.when(F.col("id").isNotNull(), F.col("set")))
    return (
        found.select("id", "size", linked.alias("set"))
        .join(by_set, "set", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: one of each group that :func:`similar_groups` finds.

    Rows are told apart by id and text, so that rows which merely share an id are judged each for
    itself; of equal ones a single one stays.  Rows without words are in no group and stay.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    groups = keep(similar_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), words, percent, "key", "text"), "groups")
    copies = keep(groups.where("key <> component_id").select("key").distinct(), "copies")
    again = keep(groups.where("n_shingles > 0").groupBy("key").count().where("count > 1").select("key"), "repeated-rows")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(copies, "key", "left_anti")
    if not again.isEmpty():
        rows = rows.join(again, "key", "left_anti").union(rows.join(again, "key", "left_semi").dropDuplicates(["key"]))
    return rows.select("row.*")
