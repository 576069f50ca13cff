"""A prefix trie over conversations that are rebuilt from the head of another one and their own tail.

No rebuilt conversation is ever written out.  A run of turns has a fingerprint: the number of its turns and a
polynomial in their hashes.  Fingerprints of neighbouring runs combine (a monoid), so those of a long
conversation come from small blocks, and every prefix of a rebuilt conversation from two stored ones: that of
the borrowed head and that of the own turns up to there.  Prefixes with equal fingerprints form a node.

Equality is verified, not assumed: the turns behind one hash must have the same stored role and text, and the
prefixes of a node the same last turn.  If a check fails, all is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.session import settle

_PRIME = (1 << 31) - 1  # products of two residues fit into 64 bits
_BASES = (1_274_216_377, 853_913_689, 1_903_220_047)
_LANES = range(len(_BASES))
_PRINT = [f"f{i}" for i in _LANES]
_TURN = ["hash_a", "hash_b"]
_NODE = ["depth", *_PRINT]
_BLOCK_BITS = 10
_ID_BITS = 12


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents from 0 to 2**42, six bits at a time."""
    result = None
    for k in range(0, 42, 6):
        table = F.expr(f"array({','.join(f'{pow(base, d << k, _PRIME)}L' for d in range(64))})")
        step = F.get(table, F.shiftright(exponent.cast("long"), k).bitwiseAND(63).cast("int"))
        result = step if result is None else result * step % _PRIME
    return result


def _turn_value(lane: int) -> Column:
    return F.pmod(F.xxhash64(*_TURN, F.lit(lane)), F.lit(_PRIME))


def turn_hashes(seed: int) -> list[Column]:
    """128 bits for the role and text of a turn."""
    return [F.xxhash64(F.lit(2 * seed + k), "role", "text").alias(name) for k, name in enumerate(_TURN)]


def _texts(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role, text)


def _same_texts(turns: DataFrame, seed: int) -> bool:
    """Whether turns with equal hashes have equal roles and texts."""
    whole = F.struct("role", "text")
    seen = _texts(turns).groupBy(*turn_hashes(seed)).agg(F.min(whole).alias("a"), F.max(whole).alias("b"))
    return seen.where("a <> b").isEmpty()


def stored_prefixes(turns: DataFrame, seed: int = 0) -> DataFrame:
    """Every turn with its position in its conversation (from 0) and the fingerprint of the turns up to it.

    Turns are put in order by range, so that a very long conversation lies in many tasks; texts are dropped
    right after.
    """
    order = ["conv_id", "turn", "role", "text", "row"]
    ordered = _texts(turns).withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    narrow = ordered.select("conv_id", *turn_hashes(seed), F.char_length("text").alias("chars"), F.monotonically_increasing_id().alias("at"))
    block = F.shiftright("at", _BLOCK_BITS)  # neighbouring turns of one task
    narrow = settle(narrow.withColumn("block", block))

    within = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    local = narrow.withColumn("k", F.count("*").over(within) - 1)
    terms = [_turn_value(i) * _power(_BASES[i], F.col("k")) % _PRIME for i in _LANES]
    local = local.withColumns({f"s{i}": F.sum(terms[i]).over(within) % _PRIME for i in _LANES})

    blocks = local.groupBy("conv_id", "block").agg(F.count("*").alias("turns"), *[F.max_by(f"s{i}", "k").alias(f"s{i}") for i in _LANES])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("turns").over(before), F.lit(0)))
    shifted = [F.col(f"s{i}") * _power(_BASES[i], F.col("start")) % _PRIME for i in _LANES]
    blocks = blocks.select("conv_id", "block", "start", *[F.coalesce(F.sum(shifted[i]).over(before), F.lit(0)).alias(f"b{i}") for i in _LANES])

    prints = [((F.col(f"b{i}") + F.col(f"s{i}") * _power(_BASES[i], F.col("start"))) % _PRIME).alias(f"f{i}") for i in _LANES]
    return settle(local.join(blocks, ["conv_id", "block"]).select("conv_id", (F.col("start") + F.col("k")).alias("position"), *_TURN, "chars", *prints))


def rebuilt_prefixes(stored: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation: conv_id, depth, fingerprint, and its last turn.

    ``base`` and ``head`` are computed from ``conv_id``: the conversation a head comes from, and how many turns.
    """
    lengths = stored.groupBy("conv_id").agg(F.count("*").alias("turns"))
    convs = lengths.select("conv_id", base.alias("base"), F.greatest(head, F.lit(0)).cast("long").alias("head"))
    bases = lengths.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    taken = F.least("head", F.coalesce("base_turns", F.lit(0)))
    convs = convs.join(bases, "base", "left").select("conv_id", "base", "head", taken.alias("taken"))

    wanted = convs.where("taken > 0").select("conv_id", F.col("base"), "taken", F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("position"))
    heads = wanted.join(stored.withColumnRenamed("conv_id", "base"), ["base", "position"])
    heads = heads.withColumn("depth", F.col("position") + 1)

    borrowed = heads.where("depth = taken").select("conv_id", *[F.col(f"f{i}").alias(f"b{i}") for i in _LANES])
    skipped = stored.where(F.col("position") == head - 1).select("conv_id", *[F.col(f"f{i}").alias(f"o{i}") for i in _LANES])
    seams = convs.join(borrowed, "conv_id", "left").join(skipped, "conv_id", "left").fillna(0)
    tails = stored.where(F.col("position") >= head).join(seams, "conv_id")
    # Own turns move towards the start where the base has fewer turns than the head.
    moved = [F.pmod(F.col(f"f{i}") - F.col(f"o{i}"), F.lit(_PRIME)) * _power(pow(b, -1, _PRIME), F.col("head") - F.col("taken")) for i, b in enumerate(_BASES)]
    prints = [((F.col(f"b{i}") + moved[i]) % _PRIME).alias(f"f{i}") for i in _LANES]
    tails = tails.select("conv_id", (F.col("taken") + F.col("position") - F.col("head") + 1).alias("depth"), *_TURN, "chars", *prints)

    empty = [F.lit(0).cast("long").alias(c) for c in ("depth", *_TURN)], [F.lit(0).cast("long").alias(c) for c in _PRINT]
    roots = lengths.select("conv_id", *empty[0], F.lit(0).alias("chars"), *empty[1])
    return settle(roots.unionByName(tails).unionByName(heads.select(*roots.columns)))


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, in order and joined by commas.

    Ids are first joined in blocks of bounded size; a task then reads a node's blocks one after another.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("x")).select("conv_id", "x.*")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = last.groupBy(*_NODE, F.shiftright("conv_id", _ID_BITS).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * (len(_NODE) + 1)
            types = [pa.int64()] * len(_NODE) + [pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if key != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    ordered = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
    return ordered.mapInArrow(run, "depth long, f0 long, f1 long, f2 long, ends_sha256 string")


def _owned_above(nodes: DataFrame) -> DataFrame:
    """Nodes with ``above``: what the nodes on the way to them save that have the same smallest member."""
    nodes = nodes.withColumn("block", F.shiftright("depth", _BLOCK_BITS))
    sums = nodes.groupBy("conv_id", "block").agg(F.sum("saves").alias("total"))
    up, within = (Window.partitionBy(*c).orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for c, o in ((["conv_id"], "block"), (["conv_id", "block"], "depth")))
    sums = sums.select("conv_id", "block", F.coalesce(F.sum("total").over(up), F.lit(0)).alias("earlier"))
    nodes = nodes.withColumn("above", F.coalesce(F.sum("saves").over(within), F.lit(0)))
    return nodes.join(sums, ["conv_id", "block"]).withColumn("above", F.col("above") + F.col("earlier")).drop("block", "earlier")


def trie_nodes(prefixes: DataFrame) -> DataFrame | None:
    """The nodes of the trie, or None if two different prefixes share a fingerprint.

    A node's smallest member stands for it.  Below a node, each conversation stands for the nodes of one unbroken
    path, so sums over a subtree are sums over a node's members of what each of them stands for.
    """
    same = [F.min(c).alias(f"min_{c}") for c in _TURN], [F.max(c).alias(f"max_{c}") for c in _TURN]
    nodes = prefixes.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), *same[0], *same[1])
    nodes = settle(nodes)
    if not nodes.where(" OR ".join(f"min_{c} <> max_{c}" for c in _TURN)).isEmpty():
        return None
    nodes = nodes.withColumnsRenamed({f"min_{c}": c for c in _TURN}).withColumn("saves", (F.col("n_convs") - 1) * F.col("chars"))
    # A prefix less its last turn is the parent's fingerprint.
    up = F.greatest(F.col("depth") - 1, F.lit(0))
    parent = {f"p{i}": F.pmod(F.col(f"f{i}") - _turn_value(i) * _power(_BASES[i], up) % _PRIME, F.lit(_PRIME)) for i in _LANES}
    nodes = nodes.withColumns({"parent_depth": F.col("depth") - 1, **parent}).drop(*[f"max_{c}" for c in _TURN], *_TURN, "chars")
    parent_key = {"parent_depth": "depth", **{f"p{i}": f"f{i}" for i in _LANES}}

    children = nodes.groupBy(*parent_key).agg(F.count("*").alias("n_children")).withColumnsRenamed(parent_key)
    names = nodes.select(*[F.col(v).alias(k) for k, v in parent_key.items()], F.col("conv_id").alias("parent_conv_id"))
    nodes = settle(nodes.join(children, _NODE, "left").fillna(0, "n_children").join(names, [*parent_key], "left").drop(*parent_key))

    stands = nodes.groupBy("conv_id").agg(F.sum("saves").alias("saves"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = prefixes.select("conv_id", *_NODE).join(stands, "conv_id").groupBy(*_NODE).agg(F.sum("saves").alias("below"), F.sum("leaves").alias("n_leaves"))
    nodes = _owned_above(nodes).join(below, _NODE).join(_end_digests(prefixes), _NODE, "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are ordered by ``turn`` (null first), then
    role and text; repeated rows are turns of their own.  A null role or text counts as empty; rows without a
    conv_id, and other columns, are left out.  Conversation c becomes the first ``head`` turns of
    conversation ``base`` (fewer if it has fewer, none if it is absent), then its own turns after its first
    ``head``; both are columns computed from conv_id.  An empty table gives no rows.

    A row holds the smallest member (conv_id) and its depth, which together tell the last turn; its parent's
    smallest member; the numbers of members, children and leaves below; ``saved_tokens``, the code points
    that sharing turns saves in the subtree; and a digest of the members that end here.
    """
    for seed in count():
        nodes = trie_nodes(rebuilt_prefixes(stored_prefixes(turns, seed), base, head)) if _same_texts(turns, seed) else None
        if nodes is not None:
            return nodes


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all ``conversations``: each starts with up to five turns of the first one of its hundred."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    conv_id = F.col("conv_id")
    return conversation_trie(turns, conv_id - conv_id % 100, F.crc32(conv_id.cast("string")) % 6)
