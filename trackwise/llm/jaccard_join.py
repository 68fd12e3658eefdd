"""Near-duplicate texts by an exact set-similarity join on word n-grams.

A text is the set of its distinct word n-grams. Two texts are linked when the Jaccard
similarity of their sets reaches the threshold, and texts connected by links form a class.
The join is a grouped prefix join:

1. N-grams get one order for the whole corpus, rarest first: by the frequencies of their words,
   which tell rare n-grams apart in a corpus of any size, and by their own count where it
   stands out, as in passages shared by many texts. Counts come from tables of fixed size that
   every text adds to, so their broadcast does not grow with the corpus. Any fixed order keeps
   the join exact; one close to the true frequencies keeps common n-grams out of the prefixes.
2. Two similar sets must share an n-gram of their prefixes, the rarest few of each set.
   Texts with equal sets become one set; sets of equal size and prefix become one group,
   and only one prefix per group enters the join.
3. On each prefix n-gram every group first meets one hub, the group whose prefix has that
   n-gram earliest. Size and position filters, and then what the two prefixes share, drop
   pairs that cannot reach the threshold; the rest are verified on whole sets.
4. Pairs already connected by verified links need no look. What remains of every n-gram's
   list, expanded to the members of the groups, is paired in full and verified, so no link
   that would join two classes is missed, while thousands of copies of one text cost one
   comparison each instead of one per pair. Texts that share a passage meet on each of its
   n-grams; they are paired on the first of them only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.llm.components import connected_components
from trackwise.llm.store import by_slices, land
from trackwise.llm.words import distinct_each, mix, shingles, slices, words

# Slots of each frequency table (two bytes each in the broadcast).
SLOTS = 1 << 20
# Slots that travel together when the tables of all tasks are added up.
BLOCK = 1 << 14
# Marks of the sieve that finds the texts to verify (one bit each in the broadcast).
SIEVE = 1 << 22
# N-grams of a set that are looked back at to see whether two sets have met before.
BEFORE = 4


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _task_tables(texts: DataFrame, size: int) -> DataFrame:
    """``block, counts``: how often the words, then the n-grams, of each slot occur in each task's
    texts. A row is a block of slots, in as few bytes as its counts need: with a row for every
    slot, adding up would take many times the memory and time of the texts themselves."""

    def count(batches):
        total = np.zeros(2 * SLOTS, dtype=np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                found = words(batch.column(0).slice(lo, hi - lo))
                np.add.at(total[:SLOTS], _slot(found.hashes), 1)
                np.add.at(total[SLOTS:], _slot(shingles(found, size)[1]), 1)
        for block, part in enumerate(total.reshape(-1, BLOCK)):
            if part.any():
                counts = part.astype(np.min_scalar_type(part.max())).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts])], ["block", "counts"])

    return texts.mapInArrow(count, "block int, counts binary")


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often the words, and the n-grams, of each slot occur in the corpus: two rows."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = counts.as_buffer()
                part = np.frombuffer(data, f"u{data.size // BLOCK}")
                sums[block] = sums[block] + part if block in sums else part.astype(np.uint64)
        for block, part in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([part.tobytes()])], ["block", "counts"])

    counted = _task_tables(texts, size).repartition("block").mapInArrow(add, "block int, counts binary").toArrow()
    out = np.zeros((2 * SLOTS // BLOCK, BLOCK), dtype=np.int64)
    for block, counts in zip(counted["block"].to_pylist(), counted["counts"]):
        out[block] = np.frombuffer(counts.as_buffer(), np.uint64)
    return out.reshape(2, SLOTS)


def _levels(counts: np.ndarray, size: int) -> np.ndarray:
    """Levels of words, which add up to an n-gram's, and the least levels of n-grams: two rows.

    The sum of its words' levels ranks an n-gram by how often it would occur if words were
    independent. In a large corpus every slot holds many n-grams; a count well above the usual
    one shows an n-gram that is common for itself, and puts it where its count belongs.
    """
    by_word, by_gram = counts
    every = np.log2(by_word.sum() + 1.0)
    # The highest sum of levels, that of a word alone in the corpus, fits the 12 bits of a value.
    step = 4095 / (size * every + 1)
    usual = np.median(by_gram)
    above = by_gram - usual - 4 * np.sqrt(usual)
    common = np.where(above > 1, (size - 1) * every + np.log2(np.maximum(above, 1)), 0)
    return np.floor(step * np.stack([np.log2(by_word + 1.0), common])).astype(np.int16)


def _ordered_sets(column: pa.Array, size: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, rarest first. A value holds the frequency level in its
    top 12 bits and 52 bits of the n-gram's hash, so sorting values sorts by frequency."""
    found = words(column)
    bounds, grams = shingles(found, size)
    running = np.concatenate([[0], np.cumsum(levels[0][_slot(found.hashes)], dtype=np.int64)])
    count = np.diff(bounds)
    first = np.arange(bounds[-1]) + np.repeat(found.first[:-1] - bounds[:-1], count)
    after = np.minimum(first + size, np.repeat(found.first[1:], count))
    level = np.maximum(running[after] - running[first], levels[1][_slot(grams)]).astype(np.uint64)
    return distinct_each(bounds, (level << np.uint64(52)) | (grams >> np.uint64(12)))


def _sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    running = np.concatenate([[np.uint64(0)], np.cumsum(mix(values), dtype=np.uint64)])
    return running[bounds[1:]] - running[bounds[:-1]]


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _described(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int, levels) -> DataFrame:
    """``id, n, set_id, group_id, prefix`` of every row; ``prefix`` has the rarest n-grams."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds, values = _ordered_sets(batch.column(1), size, levels.value)
        n = np.diff(bounds)
        # Two sets with 100 * |A & B| >= percent * |A | B| share at least percent % of either.
        length = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
        ends = np.concatenate([[0], np.cumsum(length)])
        prefix = values[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], length)]
        set_id = mix(_sums(bounds, values) + n.astype(np.uint64))
        group_id = mix(_sums(ends, prefix) ^ (n.astype(np.uint64) << np.uint64(20)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(set_id.view(np.int64)), pa.array(group_id.view(np.int64)), _lists(ends, prefix)],
            ["id", "n", "set_id", "group_id", "prefix"],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(by_slices(describe), f"id {kind}, n long, set_id long, group_id long, prefix array<long>")


def _whole_sets(texts: DataFrame, wanted: DataFrame, size: int, levels) -> DataFrame:
    """``set_id, grams`` of the texts (``id, text``) whose ids are in ``wanted``.

    The ids leave their marks in a sieve of fixed size that every executor gets; only texts
    whose id falls on a mark are worked on, so texts are never shuffled. Another text may fall
    on a mark too: it adds a set that no pair asks for.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(SIEVE))
    marks = wanted.select(mark.cast("int").alias("mark")).distinct().toArrow()["mark"].to_numpy()
    sieve = np.zeros(SIEVE, dtype=bool)
    sieve[marks] = True
    sieve = texts.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def whole(batches):
        marked = np.unpackbits(sieve.value).view(bool)
        for batch in batches:
            own = batch.filter(pa.array(marked[batch.column(0).to_numpy()]))
            for lo, hi in slices(own.column(1)) if len(own) else ():
                bounds, values = _ordered_sets(own.column(1).slice(lo, hi - lo), size, levels.value)
                set_id = mix(_sums(bounds, values) + np.diff(bounds).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(set_id.view(np.int64)), _lists(bounds, values)], ["set_id", "grams"])

    return texts.where("id is not null").select(mark.cast("int"), "text").mapInArrow(whole, "set_id long, grams array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose whole sets reach the threshold."""

    def similar(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            lo, ro = left.offsets.to_numpy(), right.offsets.to_numpy()
            lv, rv = left.values.to_numpy(), right.values.to_numpy()
            keep = []
            for i in range(len(batch)):
                x, y = lv[lo[i] : lo[i + 1]], rv[ro[i] : ro[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x"))
    two = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y"))
    found = pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")
    return land(found.distinct(), "near_duplicates")


def _may_reach(percent: int, a: str, b: str):
    """Whether two sets can reach the threshold if the n-gram at hand is the first they share:
    by their sizes, and by the n-grams left from there on. A similar pair passes at least
    where it first meets."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def _sharing_prefixes(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids that can reach the threshold with what their prefixes share.

    N-grams have one order, so beyond the prefix that ends first the sets share at most what is
    left of that set. ``prefixes`` has ``set_id, n, prefix``.
    """
    # Values are unsigned; with the sign bit turned they compare as such.
    end = F.element_at("prefix", -1).bitwiseXOR(F.lit(-(1 << 63)))
    side = F.struct("n", "prefix", end.alias("end"), (F.col("n") - F.size("prefix")).alias("left"))
    one = prefixes.select(F.col("set_id").alias("a"), side.alias("x"))
    two = prefixes.select(F.col("set_id").alias("b"), side.alias("y"))
    left = F.when(F.col("x.end") < F.col("y.end"), F.col("x.left")).when(F.col("x.end") > F.col("y.end"), F.col("y.left"))
    most = F.size(F.array_intersect("x.prefix", "y.prefix")) + F.coalesce(left, F.least("x.left", "y.left"))
    reach = (100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))
    return pairs.join(one, "a").join(two, "b").where(reach).select("a", "b").distinct()


def _in_lists(listed: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets in every n-gram's list, with what decides which of them are still to be paired.

    ``root`` is the set's class so far and ``inside`` whether the hub is of that class. ``before``
    has the last few listed n-grams of the set ahead of this one.
    """
    so_far = Window.partitionBy("set_id").orderBy("pos", "gram")
    before = F.array_compact(F.array(*[F.lag("gram", k).over(so_far) for k in range(1, BEFORE + 1)]))
    hubs = roots.select(F.col("node").alias("hub_id"), F.col("root").alias("hub_root"))
    root = F.coalesce("root", "set_id")
    found = listed.withColumn("before", before).join(hubs, F.col("hub.leader") == F.col("hub_id"), "left")
    found = found.select(
        "gram",
        "set_id",
        "n",
        "pos",
        root.alias("root"),
        (root == F.coalesce("hub_root", "hub.leader")).alias("inside"),
        (F.col("set_id") == F.col("hub.leader")).alias("is_hub"),
        (F.col("set_id") == F.col("leader")).alias("leads"),
        "before",
    )
    return land(found, "near_duplicates")


def _rest(listed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that share a list, are of different classes so far and were not
    compared yet.

    Two sets that also met on an n-gram before are left to that one. They are never left out: on
    the first n-gram that they share, neither has another one of theirs behind it.
    """
    one, two = listed.alias("one"), listed.where("not inside").alias("two")
    apart = F.expr("one.root != two.root and (one.inside or one.set_id < two.set_id) and not (one.is_hub and two.leads)")
    first = ~F.arrays_overlap("one.before", "two.before")
    met = one.join(two, (F.col("one.gram") == F.col("two.gram")) & apart & _may_reach(percent, "one", "two") & first)
    return met.select(F.least("one.set_id", "two.set_id").alias("a"), F.greatest("one.set_id", "two.set_id").alias("b"))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    ``n_shingles`` is the number of distinct ``size``-word n-grams (words lower-cased in A-Z,
    separated by blanks). Rows are linked when ``100 * |A & B| >= percent * |A | B|``;
    ``component_id`` is the smallest id reachable through links, the row itself included. A
    text of fewer words counts as one n-gram. Null, empty and blank texts have no n-grams and
    are linked with nothing; so are rows with a null id, whose component is null. Rows
    repeating an id are separate texts, each with its own component. An empty table gives no
    rows, and other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(_levels(_frequencies(docs.select(text_col), size), size))
    rows = land(_described(docs, id_col, text_col, size, percent, levels), "near_duplicates")

    known = rows.where("id is not null and n > 0")
    sets = land(
        known.groupBy("set_id", "n", "group_id").agg(F.min("id").alias("id")), "near_duplicates"
    )
    groups = sets.groupBy("group_id").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("members"))
    leaders = groups.join(sets.select(F.col("set_id").alias("leader"), "id"), "leader")
    # One row per prefix n-gram of every group; only n-grams found in two groups can pair them.
    place = (F.col("pos") * F.lit(1 << 32) + F.col("n")).alias("place")
    postings = (
        known.select("id", F.col("set_id").alias("leader"), "n", "prefix")
        .join(leaders.select("id", "leader"), ["id", "leader"], "left_semi")
        .select("leader", "n", F.posexplode("prefix").alias("pos", "gram"))
        .select("gram", "leader", place)
    )
    # The members of a group share their whole prefix: they meet under the group's own id.
    members = sets.join(groups.where("members > 1"), "group_id").select(
        F.col("group_id").alias("gram"), F.col("set_id").alias("leader"), F.col("n").alias("place")
    )
    # One shuffle serves both the aggregate and the join with it.
    postings = postings.unionByName(members).repartition("gram")
    hubs = (
        postings.groupBy("gram")
        .agg(F.min("place").alias("early"), F.min("leader").alias("low"), F.max("leader").alias("high"))
        .where("low != high")
    )
    shared = postings.join(hubs.select("gram", "early"), "gram")
    shared = shared.select(
        "gram",
        "leader",
        F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("n"),
        F.shiftright("place", 32).cast("int").alias("pos"),
        (F.col("place") == F.col("early")).alias("first"),
    )
    shared = land(shared, "near_duplicates")
    hubs = shared.where("first").groupBy("gram").agg(
        F.min("leader").alias("leader"), F.min("pos").alias("pos"), F.min("n").alias("n")
    )
    hubs = hubs.select("gram", F.struct("leader", "n", "pos").alias("hub"))
    shared = shared.select("gram", "leader", "n", "pos").join(hubs, "gram")

    pairs = (
        shared.select(F.struct("leader", "n", "pos").alias("one"), "hub")
        .where((F.col("one.leader") != F.col("hub.leader")) & _may_reach(percent, "one", "hub"))
        .select(F.least("one.leader", "hub.leader").alias("a"), F.greatest("one.leader", "hub.leader").alias("b"))
        .distinct()
    )
    pairs = land(pairs, "near_duplicates")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def ends(found: DataFrame) -> DataFrame:
        either = found.select(F.col("a").alias("set_id")).unionByName(found.select(F.col("b").alias("set_id"))).distinct()
        return sets.join(either, "set_id").select("set_id", "id")

    def verified(found: DataFrame) -> DataFrame:
        prefixes = known.join(ends(found), ["set_id", "id"], "left_semi").select("set_id", "n", "prefix")
        found = land(_sharing_prefixes(found, prefixes, percent), "near_duplicates")
        return _verified(found, land(_whole_sets(texts, ends(found).select("id"), size, levels), "near_duplicates"), percent)

    links = verified(pairs)
    roots = connected_components(links)

    # Lists whose members are not all connected yet: expand groups to members and pair the rest.
    listed = (
        shared.join(sets.select(F.col("set_id").alias("leader"), "group_id"), "leader")
        .join(sets.select("group_id", "set_id"), "group_id")
        .where((F.col("gram") != F.col("group_id")) | (F.col("set_id") == F.col("leader")))
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    )
    rest = land(_rest(_in_lists(listed, roots), percent).distinct(), "near_duplicates")
    # The stars of the first links stand for them.
    known_links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(known_links.unionByName(verified(rest)))

    classed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "id", F.coalesce("root", "set_id").alias("root")
    )
    lowest = classed.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = classed.join(lowest, "root").select("set_id", "component_id")
    return rows.join(classes, "set_id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs``, all columns, of which one text stays for each class of
    :func:`near_duplicate_classes`, that of the smallest id. Rows with a null id stay. Rows
    repeating an id are told apart by their text; those that repeat both stay or go together."""
    key = F.when(docs[id_col].isNotNull(), F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text")))
    classes = near_duplicate_classes(docs.select(key.alias("key"), docs[text_col].alias("text")), "key", "text", size, percent)
    others = classes.where("key != component_id").select("key")
    return docs.join(others, key == others["key"], "left_anti")
