"""Shared beginnings of conversations: what a cache of prefixes would save.

Every conversation is a path of turns in one tree. Turns are compared by 128-bit digests of the
whole beginning, so texts are read once and never shuffled. Equal conversations count as one
path. The paths are sorted and cut into shards of neighbours; each shard writes its part of the
tree as balanced parentheses and reads all figures of a node from the range between them. Only
the spines, the nodes on the border of two shards, occur in several shards and are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloop.llm.parentheses import closing, least_between
from driftloop.session import cut_lineage

ROOT = b""
_NODE = ("node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, shared boolean")


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def _read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each turn's role and text, and the number of words in the text."""
    for batch in batches:
        rows = [(role.encode(), text.encode()) for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        digests = pa.array([_digest(len(role).to_bytes(8), role, text) for role, text in rows], pa.binary())
        words = pa.array([len(text.split()) for _, text in rows], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "turn", "role", "start")), digests, words],
                                         ["conv_id", "turn", "role", "start", "digest", "words"])


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each a ``digest`` and its number of ``words``.

    Turns are ordered by ``turn``, null first; turns with one number by role, the first
    characters of the text, and digest.
    """
    given = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    read = given.withColumn("start", F.substring("text", 1, 32)).mapInArrow(
        _read_turns, "conv_id bigint, turn bigint, role string, start string, digest binary, words bigint")
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "start", "digest", "words")))
    return read.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the first turn, the first two turns and so on."""
    for batch in batches:
        paths = []
        for digests in batch.column("digests").to_pylist():
            path, last = [], ROOT
            for digest in digests:
                last = _digest(last, digest)
                path.append(last)
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("words"), pa.array(paths, pa.list_(pa.binary())),
                                          pa.array([path[-1] if path else ROOT for path in paths], pa.binary())], ["conv_id", "words", "path", "node"])


def _shard_tree(borders: dict[int, tuple[int, int, bool]]):
    """The nodes of one shard's tree.

    ``borders`` gives for each shard how many turns its first path shares with the shard before
    and its last path with the shard after it (-1 if there is none), and whether the latter
    goes on where the last path ends.
    """
    def tree(table: pa.Table) -> pa.Table:
        before, after, goes_on = borders[table.column("shard")[0].as_py()]
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("path", "words", "n", "first"))), key=lambda row: row[0])
        keys, words, depths, parents, steps, ends = [ROOT], [0], [0], [-1], [1], []
        line = [0]
        for path, sizes, _, _ in rows:
            same = 0
            while same < min(len(path), len(line) - 1) and keys[line[same + 1]] == path[same]:
                same += 1
            steps += [-1] * (len(line) - 1 - same)
            del line[same + 1:]
            for depth in range(same, len(path)):
                parents.append(line[-1])
                line.append(len(keys))
                keys.append(path[depth])
                words.append(sizes[depth])
                depths.append(depth + 1)
                steps.append(1)
            ends.append(line[-1])
        steps += [-1] * len(line)
        steps, words, parents = np.array(steps, np.int8), np.array(words, np.int64), np.array(parents)
        number, size = np.arange(len(keys)), len(rows[0][0]) + 1
        known = (number < size) & (number <= before)
        shared = known.copy()
        shared[line[:after + 1]] = True

        opens = np.flatnonzero(steps > 0)
        closes = closing(steps, opens)
        last = number + (closes - opens + 1) // 2
        first_path, last_path = np.searchsorted(ends, number), np.searchsorted(ends, last)
        copies = np.cumsum([0, *(row[2] for row in rows)])
        convs = copies[last_path] - copies[first_path]
        least = least_between(np.array([row[3] for row in rows], np.int64), first_path, last_path)
        leaf = np.r_[(steps[:-1] > 0) & (steps[1:] < 0), False]
        leaf[opens[-1]] = not goes_on
        leaves = np.cumsum(np.r_[0, leaf])
        saved = np.cumsum(np.r_[0, convs * words - np.where(known, 0, words)])
        children = np.bincount(parents[1:][~known[1:]], minlength=len(keys))
        columns = [pa.array(keys, pa.binary()), pa.array([keys[p] if p >= 0 else None for p in parents], pa.binary()), pa.array(depths, pa.int64()),
                   pa.array(least), pa.array(np.where(parents >= 0, least[parents], 0), mask=parents < 0), pa.array(convs), pa.array(children),
                   pa.array(leaves[closes] - leaves[opens]), pa.array(saved[last] - saved[number]), pa.array(shared)]
        return pa.table(columns, [field.split()[0] for field in _NODE.split(", ")])
    return tree


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The tree over ``paths``: one row for each distinct beginning.

    ``paths`` holds distinct paths as arrays ``path`` (a digest of each beginning) and ``words``,
    with the number ``n`` and the least id ``first`` of the conversations that take it.
    """
    shards = cut_lineage(paths.repartitionByRange("path").withColumn("shard", F.spark_partition_id()), "paths")
    ranges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    share = [-1, *(len(commonprefix([a["last"], b["first"]])) for a, b in zip(ranges, ranges[1:])), -1]
    borders = {row["shard"]: (share[i], share[i + 1], share[i + 1] == len(row["last"])) for i, row in enumerate(ranges)}
    nodes = cut_lineage(shards.groupBy("shard").applyInArrow(_shard_tree(borders), _NODE), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    whole = nodes.where("not shared").unionByName(spines, allowMissingColumns=True).drop("shared")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("spine_conv_id"))
    return whole.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("spine_conv_id", "parent_conv_id")).drop("spine_conv_id")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each node; the pieces arrive in order."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``conv_id`` that end at each ``node``.

    Ids are first joined in pieces of at most 65,536 numbers, so no task gathers all copies of one
    conversation; the pieces then pass through the hash one by one.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", 16).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("piece"))
    return pieces.repartition("node").sortWithinPartitions("node", "part").select("node", "piece").mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The tree of all distinct beginnings of the given conversations, the empty one first.

    ``conversations`` holds ``conv_id`` (distinct, not null) and ``turns`` in order, each a struct
    of ``digest`` and ``words``; see ``conversation_turns``. A conversation without turns ends
    at the root. One row for each beginning: ``conv_id`` (the least that starts with it),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``
    (words that need not be read again if each beginning is read once) and ``ends_sha256`` (of
    the ids that end there). No conversations, no rows. The digests of one conversation and
    the distinct paths of one shard are held in a task, texts are not.
    """
    chained = conversations.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words")).mapInArrow(
        _chain, "conv_id bigint, words array<bigint>, path array<binary>, node binary")
    chained = cut_lineage(chained, "chained")
    paths = chained.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.min(F.struct("path", "words")).alias("p"))
    tree = prefix_tree(paths.select("p.path", "p.words", "n", "first"))
    none = hashlib.sha256().hexdigest()
    return tree.join(hashed_ends(chained.select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
