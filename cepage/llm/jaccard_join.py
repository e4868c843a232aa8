"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact: similar documents form groups, and a document is compared with
another group only if that group's tokens, taken together, hold enough of its own.

1. Documents with equal sets count as one from here on.
2. A document can only have a partner if enough of its smallest hashes are among
   the smallest of another, and then if four fifths of its whole set occur
   elsewhere.  Both follow from the threshold, so nothing is lost.
3. What is left is grouped by smallest hashes and linked within each group.
4. A matrix of tokens and groups bounds what a document shares with another group;
   only groups that can hold a partner are opened (``group_matrix``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.llm.blocks import free_name, map_texts
from cepage.llm.components import connected_components
from cepage.llm.group_matrix import PERCENT, least_shared, open_groups
from cepage.llm.textarrays import LOWER_CASE, Texts, gather_ranges, hash_spans, mix, shingle_hashes, word_spans
from cepage.session import broadcast_if_small, discard, store

SHINGLE_WORDS = 5
GROUPINGS = 2
# Tokens of one group that a task holds at a time; larger groups are split.
GROUP_TOKENS = 1 << 21


def spare(size):
    """How many of the listed smallest hashes two partners share at least, beyond which lists are lengthened."""
    return 1 + size // 20


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, ascending, and how many each text has.

    A text with fewer than five words has one: all its words.
    """
    texts = texts._replace(data=LOWER_CASE[texts.data])
    starts, ends, rows = word_spans(texts)
    words = hash_spans(texts.data, starts, ends)
    hashes, first = shingle_hashes(words, rows, SHINGLE_WORDS)
    rows_of = rows[first]
    sizes = np.bincount(rows, minlength=len(texts.starts))
    for count in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes[rows] == count)[::count]
        whole = np.full(len(short), np.uint64(count))
        for step in range(count):
            whole = mix(whole ^ words[short + step])
        hashes, rows_of = np.concatenate([hashes, whole]), np.concatenate([rows_of, rows[short]])
    order = np.lexsort((hashes, rows_of))
    hashes, rows_of = hashes[order], rows_of[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows_of[1:] != rows_of[:-1])
    return hashes[fresh], np.bincount(rows_of[fresh], minlength=len(texts.starts))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.view(np.int64))


def _identities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one number for each set, equal for equal sets; 0 for empty ones."""
    identity = np.zeros(len(sizes), np.uint64)
    full = sizes > 0
    if full.any():
        identity[full] = np.add.reduceat(mix(hashes + np.uint64(1)), (np.cumsum(sizes) - sizes)[full])
    return identity.view(np.int64)


def _signatures(texts: Texts) -> list:
    """Size, identity and smallest hashes of each text's set."""
    hashes, sizes = shingle_sets(texts)
    # Two sets that share s hashes have k in common among their (size - s + k) smallest.
    heads = np.where(sizes > 0, np.minimum(sizes - least_shared(sizes) + spare(sizes), sizes), 0)
    return [sizes, _identities(hashes, sizes), _lists(hashes[gather_ranges(np.cumsum(sizes) - sizes, heads)], heads)]


def _whole_sets(texts: Texts) -> list:
    """Size, identity, all hashes and the grouping hashes of each text's set."""
    hashes, sizes = shingle_sets(texts)
    leads = np.zeros((len(sizes), GROUPINGS), np.uint64)
    full = sizes > 0
    if full.any():
        for grouping in range(GROUPINGS):
            leads[full, grouping] = np.minimum.reduceat(mix(hashes ^ np.uint64(grouping + 1)),
                                                        (np.cumsum(sizes) - sizes)[full])
    return [sizes, _identities(hashes, sizes), _lists(hashes, sizes),
            _lists(leads.reshape(-1), np.full(len(sizes), GROUPINGS))]


def _with_partners(tokens: DataFrame, least: Column) -> DataFrame:
    """Keep the nodes of which at least ``least`` of the listed tokens occur in another node.

    Counts the tokens that a node has to itself, so no token is joined back.
    """
    alone = (tokens.select("node", F.explode("tokens").alias("token"))
             .groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("last"))
             .where("node = last").groupBy("node").agg(F.count("*").alias("alone")))
    return (tokens.select("node", "size", F.size("tokens").alias("listed")).join(alone, "node", "left")
            .where(F.col("listed") - F.coalesce("alone", F.lit(0)) >= least).select("node"))


def link_group(sets: np.ndarray, listed: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Connect all sets of a group which links connect, each to the first of them.

    ``sets`` has the ``listed`` tokens of one set after another; tokens that no
    other set can have may be left out of them but count in ``sizes``.

    A set that shares too little with the union of all others is never compared.
    Each linked set leaves the list of those still to be found, so copies cost
    one comparison each.
    """
    _, ids, counts = np.unique(sets, return_inverse=True, return_counts=True)
    firsts = np.cumsum(listed) - listed
    shared = np.add.reduceat(counts[ids] > 1, firsts, dtype=np.int64)
    left = np.flatnonzero(shared >= least_shared(sizes))
    held = np.zeros(len(counts), bool)
    links: list[tuple[int, int]] = []
    while left.size > 1:
        root, left = int(left[0]), left[1:]
        waiting = [root]
        flat = ids[gather_ranges(firsts[left], listed[left])]
        while waiting and left.size:
            query = waiting.pop()
            own = ids[firsts[query]:firsts[query] + listed[query]]
            held[own] = True
            common = np.add.reduceat(held[flat], np.cumsum(listed[left]) - listed[left], dtype=np.int64)
            held[own] = False
            near = 100 * common >= PERCENT * (sizes[query] + sizes[left] - common)
            if near.any():
                found = left[near].tolist()
                links += [(root, other) for other in found]
                waiting += found
                left = left[~near]
                flat = ids[gather_ranges(firsts[left], listed[left])]
    return links


def _link_rows(rows: DataFrame) -> DataFrame:
    """Link the sets of each ``group``; ``rows`` has ``group``, ``node``, ``size`` and ``tokens``."""
    def link(batches):
        group, names, sizes, sets = None, [], [], []

        def finish():
            if len(names) > 1:
                pairs = link_group(np.concatenate(sets), np.array([len(x) for x in sets]), np.array(sizes))
                if pairs:
                    ends = np.array(names)[np.array(pairs)]
                    yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            tokens = batch.column(3)
            flat, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            for i, (key, node, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if key != group:
                    yield from finish()
                    group, names, sizes, sets = key, [], [], []
                names.append(node)
                sizes.append(size)
                sets.append(flat[offsets[i]:offsets[i + 1]].copy())
        yield from finish()

    return (rows.select("group", "node", "size", "tokens").repartition("group")
            .sortWithinPartitions("group", "node").mapInArrow(link, "a bigint, b bigint"))


def _lead_groups(nodes: DataFrame) -> DataFrame:
    """Put nodes that have a smallest hash in common into groups of bounded size, one for each such hash."""
    keys = nodes.select("node", "size", F.posexplode("leads").alias("grouping", "lead"))
    parts = (keys.groupBy("grouping", "lead").agg(F.sum("size").alias("total"), F.count("*").alias("members"))
             .where("members > 1")
             .select("grouping", "lead", "members", F.ceil(F.col("total") / GROUP_TOKENS).cast("int").alias("parts")))
    return (keys.join(parts, ["grouping", "lead"])
            .select("node", F.xxhash64("lead", "grouping", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("group"),
                    "members"))


def _links_between_groups(nodes: DataFrame, components: DataFrame, compared: DataFrame) -> DataFrame:
    """Find the links that lead from one group to another.

    Linked nodes form a group.  So do the others that were ``compared`` with each other,
    since similar documents without links would otherwise all ask for one another.

    Each opened group meets the sets that opened it.  If either side is too large for
    one task it is cut into parts, and each part of one side meets each of the other.
    """
    sets = nodes.select("node", "size", "tokens")
    largest = compared.groupBy("node").agg(F.max(F.struct("members", "group")).alias("largest"))
    named = (nodes.select("node", F.size("tokens").alias("listed")).join(components, "node", "left")
             .join(largest, "node", "left")
             .select("node", "listed", F.coalesce("component", "largest.group", "node").alias("group")))
    groups = store(named.join(named.groupBy("group").agg(F.count("*").alias("members")), "group"))
    opened = store(open_groups(sets, groups.drop("listed")))
    asking = opened.join(groups.select("node", "listed"), "node").withColumn("asks", F.lit(True))
    asked = (groups.select("node", F.col("group").alias("target"), "listed")
             .join(opened.select("target").distinct(), "target").withColumn("asks", F.lit(False)))
    meeting = asking.unionByName(asked)

    def parts(asks: bool) -> Column:
        return F.ceil(F.sum(F.when(F.col("asks") == asks, F.col("listed"))) / GROUP_TOKENS).cast("int")

    sides = meeting.groupBy("target").agg(parts(True).alias("askers"), parts(False).alias("holders"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("asks"), F.col("askers")).otherwise(F.col("holders")))
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("holders")).otherwise(F.col("askers")) - 1))
    met = meeting.join(sides, "target").select("node", "target", "asks", own.alias("own"), other.alias("other"))
    asker, holder = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own")))
    return _link_rows(met.select("node", F.xxhash64("target", asker, holder).alias("group")).join(sets, "node"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that can be reached over links; a row
    without words, or with a null text, has an empty set and links with nothing.
    Rows with the same key count as one document.  ``key`` must be an integer;
    rows with a null key have a null component.
    """
    signed = store(map_texts(docs, text, [key], "size bigint, node bigint, tokens array<bigint>", _signatures)
                   .withColumnRenamed(key, "key"))
    heads = signed.where("size > 0").select("node", "size", "tokens")
    # The partner's list may be shorter, as its set may have a fifth fewer.
    wanted = _with_partners(heads, 1 + F.floor(F.ceil(F.col("size") * PERCENT / 100) / 20))
    owners = store(signed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("key").alias("owner")))

    chosen = docs.select(F.col(key).alias("owner"), F.col(text).alias("text"))
    chosen = chosen.join(broadcast_if_small(owners), "owner", "left_semi")
    nodes = store(map_texts(chosen, "text", ["owner"], "size bigint, node bigint, tokens array<bigint>, "
                            "leads array<bigint>", _whole_sets)
                  .join(broadcast_if_small(owners), ["owner", "node"], "left_semi").drop("owner"))
    kept = store(_with_partners(nodes, F.ceil(F.col("size") * PERCENT / 100)))
    near = store(nodes.join(broadcast_if_small(kept), "node", "left_semi"))
    discard(nodes)

    compared = store(_lead_groups(near))
    within = store(_link_rows(compared.select("node", "group").join(near.select("node", "size", "tokens"), "node")))
    groups = connected_components(within)
    between = _links_between_groups(near, groups, compared)
    sets = signed.where("size > 0").select("key", "node")
    same_key = (sets.join(sets.groupBy("key").agg(F.min("node").alias("other"), F.max("node").alias("last"))
                          .where("other < last"), "key").select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    labels = connected_components(grouped.unionByName(between).unionByName(same_key))
    labelled = (signed.select("key", "size", "node").join(labels, "node", "left")
                .withColumn("label", F.when(F.col("size") > 0, F.coalesce("component", "node"))))
    first = labelled.where("label is not null").groupBy("label").agg(F.min("key").alias("first"))
    return (labelled.join(first, "label", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("first", "key").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest key of each component, with all columns.

    Keys may be null or repeated: rows are one document only if key and text are
    equal, and one of them stays.  A null key counts as the largest.
    """
    name = free_name(docs, "name")
    # Fields compare in this order; the hash only tells texts with the same key apart.
    named = docs.withColumn(name, F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"),
                                           F.xxhash64(text).alias("content")))
    first = store(near_duplicates(named, text, name).where(F.col("component_id") == F.col(name))
                  .groupBy(name).agg(F.count("*").alias("copies")))
    kept = named.join(broadcast_if_small(first.select(name)), name, "left_semi")
    # Sorting out repeated rows moves all texts, so it is done only where there are any.
    unique = first.where("copies > 1").isEmpty()
    return (kept if unique else kept.dropDuplicates([name])).drop(name)
