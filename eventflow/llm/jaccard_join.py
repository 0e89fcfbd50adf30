"""Link documents whose sets of word shingles have a high Jaccard similarity.

Two sets that similar differ in few shingles, and the number is bounded by
the smaller size. Hashing parts the universe of shingles into segments;
with one segment more than there can be differences, some segment is equal
in both sets. A segment may also be indexed with all variants that lack one
shingle; it then absorbs a difference and counts for two. For each band of
sizes the cheapest mix of both kinds is chosen. Sets that share an entry
are compared shingle by shingle, so the links are exact.

Most texts resemble no other, and their entries need not be shuffled at all.
In any fixed order, two similar sets share many of their first shingles; so
a set of whose first shingles too few occur elsewhere is left out.

Pairs are never listed. Sets that share an entry, directly or through
others, form a family. Each set travels once to where its family is
compared. A large family is divided by entries: only sets that share one
meet. Where very many share one, sets that differ only in shingles of their
own are alike to all others, so one stands for all of them; what is left is
dealt into blocks, and pairs of blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.shared import saved
from eventflow.llm.words import Texts, chunks, mixed, sums, words

#: Costs by which segments are allotted: an index entry is 1, comparing two unlike sets this much.
COMPARISON = 1000.0
#: Shingles in the sets of one block, which bounds what a task compares at once.
BLOCK = 200_000
#: Sets in one block; a comparison holds a number for every pair of them.
SETS = 500
#: Shingles for which a comparison marks at once which sets have them.
COLUMNS = 512
_U = np.uint64


def shingles(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of ``length`` words, ordered by both; a shorter text is one shingle."""
    found = words(texts, fold=True)
    n = len(found.row)
    begin = np.arange(n)
    size = np.bincount(found.row, minlength=texts.rows())
    ends = np.cumsum(size)
    taken = np.minimum(size, length)[found.row]
    full = begin + taken <= ends[found.row]
    begin, row = begin[full], found.row[full]
    value = sums(found.hash, begin, begin + taken[full])
    order = np.argsort(value)
    order = order[np.argsort(row[order], kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


@cache
def bands(percent: int, largest: int) -> np.ndarray:
    """Where each band of set sizes begins: sets that link are in the same band or in neighbouring ones."""
    begins = [1]
    while begins[-1] <= largest:
        begins.append(begins[-1] * 100 // percent + 1)
    return np.array(begins)


@cache
def segments(size: int, percent: int) -> tuple[int, int]:
    """How many segments to index as they are, and with one-deletion variants, for sets of up to ``size``."""
    differences = (100 - percent) * size // percent
    options = []
    for loose in range((differences + 1) // 2 + 1):
        exact = max(differences + 1 - 2 * loose, 0)
        held = size / (exact + loose)  # shingles in a segment
        chance = COMPARISON * 2.0**-held
        options.append((exact * (1 + chance) + loose * (held + 1) * (1 + 2 * chance), exact, loose))
        if loose > 8 and options[-1][0] > 2 * options[0][0]:
            break
    return min(options)[1:]


def entries(row: np.ndarray, value: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the index entries of each set, for its own band of sizes and the one below."""
    begins = bands(percent, int(size.max(initial=1)))
    own = np.searchsorted(begins, size, "right") - 1
    rows, hashes = [], []
    for below in (0, 1):
        band = np.maximum(own - below, 0)
        exact, loose = np.array([segments(int(begins[b + 1]) - 1, percent) for b in range(band.max(initial=0) + 1)]).T
        count = np.where((size > 0) & (own >= below), (exact + loose)[band], 0)
        first = np.cumsum(count) - count
        used = count[row] > 0
        of, x = row[used], mixed(value[used], 1)
        place = (mixed(x, 2) % np.maximum(count, 1).astype(_U)[of]).astype(np.int64)
        total = np.zeros(count.sum(), _U)
        np.add.at(total, first[of] + place, x)
        set_of = np.repeat(np.arange(len(size)), count)
        which = np.arange(len(total)) - first[set_of]
        key = mixed(band[set_of].astype(_U) << _U(32) | which.astype(_U), 3)
        rows.append(set_of)
        hashes.append(mixed(total ^ key))
        lacks = place >= exact[band][of]
        if lacks.any():
            at = first[of[lacks]] + place[lacks]
            rows.append(of[lacks])
            hashes.append(mixed((total[at] - x[lacks]) ^ key[at]))
    return np.concatenate(rows), np.concatenate(hashes)


def _lists(row: np.ndarray, value: np.ndarray, rows: int) -> pa.Array:
    """``value`` as one list for each row; ``row`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), pa.array(value.view(np.int64)))


def shared_at_least(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first shingles a set of this size shares with any set that links to it and is no smaller."""
    return size * (100 - percent) // 200 + 1


def first_shingles(size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles from the first on to look at, and how many of them must occur in another set.

    Two linked sets have at least ``common`` shingles in common. Of the n-th smallest of these,
    all but ``size - common + n`` shingles of either set come after it. So both sets have n common
    ones among their first ``size - common + n``, with n as the smaller set demands.
    """
    common = -(-size * percent // 100)
    return np.minimum(size - common + shared_at_least(size, percent), size), shared_at_least(common, percent)


def _measured_sets(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """Size and 128-bit fingerprint of every document's set, and how many of its first shingles others must have."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, value = shingles(part, length)
                size = np.bincount(row, minlength=part.rows())
                prints = []
                for seed in (4, 5):
                    total = np.zeros(part.rows(), _U)
                    np.add.at(total, row, mixed(value, seed))
                    prints.append(pa.array(total.view(np.int64)))
                columns = [batch.column(0).slice(part.first, part.rows()), pa.array(size), *prints, pa.array(first_shingles(size, percent)[1])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "print_a", "print_b", "needed"])

    return docs.mapInArrow(measure, "id bigint, size bigint, print_a bigint, print_b bigint, needed bigint")


def _first_shingles(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """The first shingles of every document's set: id, shingle."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in chunks(batch.column(1)):
                row, value = shingles(part, length)
                size = np.bincount(row, minlength=part.rows())
                early = np.arange(len(row)) - (np.cumsum(size) - size)[row] < first_shingles(size, percent)[0][row]
                yield pa.RecordBatch.from_arrays([pa.array(ids[part.first + row[early]]), pa.array(value[early].view(np.int64))], names=["id", "shingle"])

    return docs.mapInArrow(first, "id bigint, shingle bigint")


def _entries(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """The index entries of every document's set: id, entries."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, value = shingles(part, length)
                of, found = entries(row, value, np.bincount(row, minlength=part.rows()), percent)
                order = np.argsort(of, kind="stable")
                columns = [batch.column(0).slice(part.first, part.rows()), _lists(of[order], found[order], part.rows())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "entries"])

    return docs.mapInArrow(index, "id bigint, entries array<bigint>")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """The set of every document: id, size, shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                row, value = shingles(part, length)
                columns = [batch.column(0).slice(part.first, part.rows()), pa.array(np.bincount(row, minlength=part.rows())), _lists(row, value, part.rows())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "shingles"])

    return docs.mapInArrow(sets, "id bigint, size bigint, shingles array<bigint>")


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as tie together all that are linked."""
    size = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), size)
    value, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[place] > 1
    of, place = of[common], column[place[common]]
    order = np.argsort(place, kind="stable")
    of, place = of[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        own = slice(*np.searchsorted(place, [first, first + COLUMNS]))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[of[own], place[own] - first] = 1
        shared += part @ part.T
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        near = i + 1 + np.flatnonzero(100 * shared[i, i + 1 :] >= percent * (size[i] + size[i + 1 :] - shared[i, i + 1 :]))
        for j in near[np.unique(group[near], return_index=True)[1]]:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _measured(members: DataFrame) -> DataFrame:
    """Rows of group, row, size in groups of two or more, with the number of blocks that the group needs."""
    need = F.greatest(F.ceil(F.sum("size") / BLOCK), F.ceil(F.count(F.lit(1)) / SETS)).cast("int")
    groups = members.groupBy("group").agg(need.alias("blocks"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return members.join(groups.drop("times"), "group")


def _alike(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of large groups (group, row, size) with ``common``, their shingles that others of the group have, and ``head``.

    Members with the same head have equally many shingles and the same common ones.
    """
    held = members.join(sets.select("row", "shingles"), "row")
    prints = {"print_a": F.lit(0), "print_b": F.lit(1)}
    # A shingle that occurs once has one owner; taking it out of the owner's fingerprint leaves that of the common ones.
    once = held.select("group", "row", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("times"))
    own = once.where("times = 1").groupBy("group", "row").agg(F.count(F.lit(1)).alias("own"), *(F.bit_xor(F.xxhash64("shingle", salt)).alias(f"own_{k}") for k, salt in prints.items()))

    def whole(salt: Column) -> Column:
        return F.aggregate("shingles", F.lit(0).cast("bigint"), lambda total, x: total.bitwiseXOR(F.xxhash64(x, salt)))

    common = held.select("group", "row", "size", *(whole(salt).alias(k) for k, salt in prints.items())).join(own, ["group", "row"], "left").select(
        "group", "row", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"), *(F.col(k).bitwiseXOR(F.coalesce(f"own_{k}", F.lit(0))).alias(k) for k in prints)
    )
    common = saved(common, "common-shingles")
    kind = ["group", "size", "common", *prints]
    return saved(common.join(common.groupBy(kind).agg(F.min("row").alias("head")), kind).drop(*prints), "alike-sets")


def _compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (group, a, b) between rows of ``sets`` that are in the same group: rows of group, row, blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                flat = members.values
                names, held = flat.field("row").to_numpy(), flat.field("shingles")
                links = linked([held[i].values.to_numpy() for i in range(len(held))], percent)
                found += [(group, names[i], names[j]) for i, j in links]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], names=["group", "a", "b"])

    # Every pair of a group's blocks is a cell.
    dealt = members.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "row")
    held = cells.join(sets.select("row", "shingles"), "row").groupBy("group", "low", "high").agg(F.collect_list(F.struct("row", "shingles")).alias("members"))
    return held.select("group", "members").mapInArrow(compare, "group bigint, a bigint, b bigint")


def similar_documents(docs: DataFrame, percent: int = 90, length: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``: ``id_col``, n_shingles, component_id.

    A shingle has ``length`` words. ``id_col`` must be an integer column. Words are parted by white space, with A-Z in lower
    case. Null texts and texts without words have no shingles and link with nothing. A row
    whose id is null is returned with a null component. Rows that repeat an id share a
    component. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    index = saved(_measured_sets(texts, percent, length), "shingle-index")
    filled = index.where((F.col("size") > 0) & F.col("id").isNotNull())
    # Equal sets need no comparison; the smallest id of each stands for all of them.
    kind = ["print_a", "print_b", "size"]
    equal = saved(filled.join(filled.groupBy(kind).agg(F.min("id").alias("first")), kind).select("id", "first"), "equal-sets")
    heads = equal.select(F.col("first").alias("id")).distinct()
    copies = saved(equal.select("id").distinct().join(heads, "id", "left_anti"), "further-copies")

    # A set can only link if enough of its first shingles are among the first of another.
    texts = texts.where("id IS NOT NULL").join(copies, "id", "left_anti")
    early = _first_shingles(texts, percent, length)
    common = early.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("shingle")
    found = early.join(common, "shingle").groupBy("id").agg(F.count(F.lit(1)).alias("found"))
    needed = filled.groupBy("id").agg(F.min("needed").alias("needed"))
    alike = saved(found.join(needed, "id").where("found >= needed").select("id"), "sets-to-compare")
    texts = saved(texts.join(alike, "id"), "texts-to-compare")

    # Sets that share an entry, directly or through others, form a family; only its members are compared.
    listed = _entries(texts, percent, length).select("id", F.explode("entries").alias("entry"))
    groups = listed.groupBy("entry").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot != last")
    ties = listed.join(groups.drop("last"), "entry").select("id", "pivot").distinct()
    ties = ties.join(equal, "id").select(F.col("first").alias("a"), F.col("pivot").alias("id")).join(equal, "id").select("a", F.col("first").alias("b"))
    ties = saved(ties.distinct(), "shingle-ties")
    families = saved(components(ties), "shingle-families").select(F.col("node").alias("id"), F.col("component").alias("group"))
    sets = _sets(texts.join(families.select("id"), "id"), length).withColumn("row", F.monotonically_increasing_id())
    sets = saved(sets, "shingle-sets")
    members = saved(_measured(sets.select("id", "row", "size").join(families, "id")), "family-members")

    # In a family larger than a block, only sets with an entry of the same pivot meet.
    stars = members.where("blocks > 1").select("id", "row", "size").join(ties.select(F.col("a").alias("id"), F.col("b").alias("group")), "id")
    stars = saved(_measured(stars.select("group", "row", "size")), "entry-members")
    alike = _alike(stars.where("blocks > 1").drop("blocks"), sets)
    columns = ["group", "row", "blocks"]
    compared = members.where("blocks = 1").select(columns).unionByName(stars.where("blocks = 1").select(columns))
    compared = compared.unionByName(_measured(alike.where("row = head").select("group", "row", "size")).select(columns))
    near = saved(_compared(compared, sets, percent), "near-sets")

    # What links with a head links with all that are like it; these link with each other if they have enough in common.
    others = near.unionByName(near.select("group", F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("group", F.col("a").alias("head")).agg(F.min("b").alias("b"))
    followers = alike.where("row != head")
    among = followers.where(100 * F.col("common") >= percent * (2 * F.col("size") - F.col("common")))
    rows = near.select("a", "b").unionByName(followers.join(others, ["group", "head"]).select(F.col("row").alias("a"), "b"))
    rows = rows.unionByName(among.select(F.col("row").alias("a"), F.col("head").alias("b"))).distinct()
    ids = sets.select("row", "id")
    links = rows.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    links = links.unionByName(equal.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = components(links)
    result = index.select("id", "size").join(found.withColumnRenamed("node", "id"), "id", "left")
    return result.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % Jaccard similarity of their 3-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
