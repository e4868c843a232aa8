"""Which groups of sets may hold a partner of a set from another group.

A matrix says which tokens occur in which group.  A set can only have a partner in
a group whose union holds four fifths of its tokens, so all other groups stay
closed.  Counting this for every set and group would cost too much, because a
common token lies in many groups.  So candidates are found by bundles first:

* Partners of sizes a and b differ in at most a ninth of a + b tokens.  Tokens are
  dealt by hash into more bundles than that, so some bundle is equal in both.
* A bundle of two or three tokens from different places of a text is rare, even if
  the text consists of passages that many others have.
* Partners have several bundles in common, a twentieth of their size.  To find that many, a
  set needs to look up only its rarest bundles: that many more than may differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.llm.textarrays import mix
from cepage.session import discard, store

PERCENT = 80
# Tokens that are dealt into bundles at a time.
BLOCK_TOKENS = 1 << 20
_SINGLE = np.uint64(0x5851F42D4C957F2D)


def _levels() -> np.ndarray:
    """Smallest sizes of the levels: a set's partners are on its own level or on one beside it."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-100 * bounds[-1] // PERCENT)))
    return np.array(bounds)


LEVELS = _levels()


def least_shared(size):
    """How many of its ``size`` tokens a set shares with any partner at least."""
    return -(-PERCENT * size // 100)


def most_different(total):
    """How many tokens only one of two partners has at most, if they have ``total`` tokens together."""
    return total * (100 - PERCENT) // (100 + PERCENT)


def bundle_keys(tokens: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Deal the tokens of each set into bundles, once for each level on which it may have a larger partner.

    Returns, for each way of dealing, the sets' places, how many of their keys a
    partner may lack, how many keys partners have in common at least, how many keys
    each set has, and all keys.  If a set has too few bundles to promise that, its single
    tokens are keys too, so that two such sets still meet.
    """
    dealt, unsure = [], np.zeros(len(sizes), bool)
    level = np.searchsorted(LEVELS, sizes, "right") - 1
    hashed = mix(tokens)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for above in (0, 1):
        largest = np.minimum(100 * sizes // PERCENT, LEVELS[level + above + 1] - 1)
        spare = most_different(sizes + largest)
        # All sets on a level use the same number of bundles.
        parts = 2 + most_different(2 * (LEVELS[level + above + 1] - 1)) * 8 // 5
        firsts = np.cumsum(parts) - parts
        place = tokens % parts[owner].astype(np.uint64)
        bundle = firsts[owner] + place.astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, bundle, hashed)
        used = np.zeros(len(sums), bool)
        used[bundle] = True
        holder = np.repeat(np.arange(len(sizes)), parts)
        met = largest >= LEVELS[level + above]
        used &= met[holder]
        filled = np.flatnonzero(used)
        holder = holder[filled]
        name = (level[holder] + above).astype(np.uint64) << np.uint64(40) | (filled - firsts[holder]).astype(np.uint64)
        counts = np.bincount(holder, minlength=len(sizes))
        common = np.maximum(LEVELS[level + above] // 20, 1)
        unsure |= met & (counts < spare + common)
        rows = np.flatnonzero(met)
        dealt.append((rows, spare[rows], common[rows], counts[rows], mix(sums[filled] ^ mix(name + np.uint64(1)))))
    rows = np.flatnonzero(unsure)
    dealt.append((rows, (sizes - least_shared(sizes))[rows], np.ones(len(rows), np.int64), sizes[rows],
                  mix(tokens[unsure[owner]] ^ _SINGLE)))
    return dealt


def _deal(batches):
    """Give each set's bundle keys; see ``bundle_keys``."""
    for batch in batches:
        nodes, lists = batch.column(0), batch.column(1)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values.to_numpy().view(np.uint64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_TOKENS, "right")) - 1)
            sizes = np.diff(offsets[first:last + 1])
            for way, (rows, spare, common, counts, keys) in enumerate(bundle_keys(flat[offsets[first]:offsets[last]], sizes)):
                ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.record_batch([nodes.take(pa.array(rows + first)), pa.array(np.full(len(rows), way, np.int32)),
                                       pa.array(spare.astype(np.int32)), pa.array(common.astype(np.int32)),
                                       pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))],
                                      names=["node", "way", "spare", "common", "keys"])
            first = last


def _candidates(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of ``node`` and another group, ``target``, that have enough rare bundles in common.

    Of two groups, the sets of the one with fewer members ask the other.
    """
    dealt = store(sets.select("node", "tokens")
                  .mapInArrow(_deal, "node bigint, way int, spare int, common int, keys array<bigint>").join(groups, "node"))
    held = dealt.select("node", "way", "spare", "common", "group", "members", F.size("keys").alias("listed"),
                        F.explode("keys").alias("key"))
    between = (held.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.count("*").alias("holders"))
               .where("low < high").select("key", "holders"))
    # Keys that only the own group has are the rarest of all, so they come off the number to look up.
    wanted = F.col("spare") + F.col("common") - F.col("listed") + F.size("found")
    heads = store(held.join(between, "key").groupBy("node", "way", "spare", "common", "group", "members", "listed")
                  .agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("found"))
                  .where((wanted > 0) & (F.size("found") >= F.col("common")))
                  .select("node", "way", "common", F.struct("members", "group").alias("own"),
                          F.explode(F.slice("found", F.lit(1), wanted)).alias("head"))
                  .select("node", "way", "common", "own", "head.key"))
    discard(dealt)
    others = heads.select("key", F.col("own").alias("other")).distinct()
    return (heads.join(others, "key").where("own < other")
            .groupBy("node", "way", "common", F.col("other.group").alias("target")).agg(F.count("*").alias("met"))
            .where("met >= common").select("node", "target").distinct())


def open_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``node`` and ``target`` for each group outside its own that may hold a partner of a set.

    ``sets`` has ``node``, ``size`` and all ``tokens`` of each set; ``groups`` has
    ``node``, ``group`` and the group's number of ``members``.  Of two partners in
    different groups, at least one finds the other's group.
    """
    asked = store(_candidates(sets, groups))
    targets = asked.select(F.col("target").alias("group")).distinct()
    matrix = (groups.join(targets, "group").join(sets, "node")
              .select(F.col("group").alias("target"), F.explode("tokens").alias("token")).distinct())
    return (asked.join(sets, "node").select("node", "size", "target", F.explode("tokens").alias("token"))
            .join(matrix, ["target", "token"]).groupBy("node", "size", "target").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= F.ceil(F.col("size") * PERCENT / 100)).select("node", "target"))
