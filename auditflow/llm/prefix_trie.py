"""A trie of conversations that share their first turns, built from fingerprints alone.

A conversation may be rebuilt from the head of another, its base, and its own later turns. The
texts are never put together. A run of turns has the fingerprint ``h`` and the power
``p`` of a base number, and the run ``a`` followed by ``b`` has ``h(a) * p(b) + h(b)`` and ``p(a) * p(b)``. Such products
can be grouped at will, so turns are fingerprinted where they lie, the parts of a conversation that spans
several tasks are joined by their products, and so are a base's head and a conversation's own turns.

Prefixes of one depth and fingerprint are one node. That rests on checks, not on chance: all members of a
node must agree on the prefix before it and on the last turn, and no two different stored turns may go by
one number. If a check fails, all is built again with other numbers.

A node belongs to its smallest conversation. The nodes of one conversation form a chain, and
chains hang below each other. Sums over subtrees therefore take about log(height) rounds over the
chains, and one running sum along each, done in blocks so that no task holds a long chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.session import reliable_checkpoint

# Two fingerprints modulo this prime make one; products of such numbers fit a decimal of 38 digits.
PRIME = 2**61 - 1
HASHES = (1, 2)
# Characters of a text that order turns of one number, before a hash of the whole.
ORDERING_CHARACTERS = 64
# Depths summed together along a chain.
BLOCK = 1024
# Numbers of conversations joined into one text before hashing.
IDS_TOGETHER = 65_536
# What is known of a run of turns: their number, two fingerprints and two powers.
STATE = ["at", "h1", "h2", "p1", "p2"]


def base_number(seed: int, which: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{seed},{which}".encode()).digest()[:8], "big") % (PRIME - 3) + 2


def product(a: Column, b: Column) -> Column:
    """``a * b`` modulo ``PRIME``."""
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)") % F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def joined(h: Column, after_h: Column, after_p: Column) -> Column:
    """Fingerprint of a run followed by another."""
    return F.pmod(product(h, after_p) + after_h, F.lit(PRIME))


def numbered_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """``conv_id``, ``role``, ``text``, ``turn``, ``size`` in code points, and the turn's numbers ``x1`` and ``x2``.

    A null role or text counts as empty. Rows without a ``conv_id`` are left out.
    """
    filled = conversations.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    marks = [F.pmod(F.xxhash64(F.lit(seed), F.lit(which), "role", "text"), F.lit(PRIME)).alias(f"x{which}") for which in HASHES]
    return filled.withColumn("size", F.char_length("text").cast("long")).select("*", *marks)


def ambiguous(turns: DataFrame) -> bool:
    """Whether two different turns go by the same numbers."""
    return not turns.groupBy("x1", "x2", "role", "text").agg(F.lit(1)).groupBy("x1", "x2").count().where("count > 1").isEmpty()


def fingerprinted(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's place ``at`` in its conversation, from 1, and the fingerprint and power of the turns up to it.

    Turns are ordered by ``turn``, nulls first, then by role, text beginning and a hash of the text. The order is one range
    per task, so a conversation of any length spreads over tasks. Each fingerprints its own stretch;
    what the tasks before hold of its first conversation is then joined on.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "start", "x1"]
    keyed = turns.select("conv_id", "turn", "role", F.substring("text", 1, ORDERING_CHARACTERS).alias("start"), "size", "x1", "x2")
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "conv_id", "size", "x1", "x2")
    bases = [base_number(seed, which) for which in HASHES]
    start = (0, 0, 0, 1, 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, start
        for batch in batches:
            rows = []
            for conv, *x in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "x1", "x2"))):
                at, h1, h2, p1, p2 = state if conv == last else start
                state = at + 1, (h1 * bases[0] + x[0]) % PRIME, (h2 * bases[1] + x[1]) % PRIME, p1 * bases[0] % PRIME, p2 * bases[1] % PRIME
                last = conv
                rows.append(state)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *STATE])

    scanned = reliable_checkpoint(ranged.mapInArrow(scan, ranged.schema.simpleString()[7:-1] + "".join(f",{name}:bigint" for name in STATE)))
    ends = scanned.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", *STATE)).alias("last"))
    before = turns.sparkSession.createDataFrame(carried(ends.orderBy("part").collect()), "part int, conv_id long, " + ", ".join(f"b_{name} long" for name in STATE))
    # One row per task at most.
    both = scanned.join(F.broadcast(before), ["part", "conv_id"], "left").drop("part")
    fixed = {"at": F.col("at") + F.coalesce("b_at", F.lit(0))}
    for which in HASHES:
        h, p = F.col(f"h{which}"), F.col(f"p{which}")
        fixed[f"h{which}"] = F.when(F.col("b_at").isNull(), h).otherwise(joined(F.col(f"b_h{which}"), h, p))
        fixed[f"p{which}"] = F.when(F.col("b_at").isNull(), p).otherwise(product(F.col(f"b_p{which}"), p))
    return both.select("conv_id", "size", "x1", "x2", *[column.alias(name) for name, column in fixed.items()])


def carried(ends: list) -> list[tuple]:
    """For each task whose first conversation began in earlier ones: what they hold of it."""
    found, open_ = [], None
    for end in ends:
        conv, at, h1, h2, p1, p2 = end["last"]
        if open_ and open_[0] == end["first"]:
            found.append((end["part"], *open_))
            if conv == end["first"]:
                _, b_at, *b = open_
                at, h1, h2, p1, p2 = b_at + at, (b[0] * p1 + h1) % PRIME, (b[1] * p2 + h2) % PRIME, b[2] * p1 % PRIME, b[3] * p2 % PRIME
        open_ = (conv, at, h1, h2, p1, p2)
    return found


def members(turns: DataFrame, base: Column, head: Column, longest_head: int, seed: int) -> DataFrame:
    """One row for every prefix of every rebuilt conversation, from the empty one at ``depth`` 0.

    ``h1`` and ``h2`` are its fingerprint, ``x1`` and ``x2`` its last turn, ``size`` that turn's code points; ``ends`` says
    that the conversation is no longer than this.
    """
    state = F.struct("h1", "h2", "x1", "x2", "size")
    heads = F.array_sort(F.collect_list(F.when(F.col("at") <= longest_head, F.struct("at", state.alias("run")))))
    own = turns.groupBy("conv_id").agg(F.max("at").alias("length"), heads.alias("heads")).select("*", base.alias("base"), head.alias("head"))
    bases = own.select(F.col("conv_id").alias("base"), F.col("heads").alias("base_heads"))
    # The head of a base that is missing is empty.
    plans = own.join(bases, "base", "left").withColumn("base_heads", F.coalesce(F.slice("base_heads", 1, F.col("head")), F.array().cast(own.schema["heads"].dataType)))
    plans = plans.withColumn("taken", F.size("base_heads")).withColumn("total", F.col("taken") + F.greatest(F.col("length") - F.col("head"), F.lit(0)))
    plans = reliable_checkpoint(plans.drop("base"))
    empty = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("h1", "h2", "x1", "x2", "size")])
    root = F.array(F.struct(F.lit(0).cast("long").alias("at"), empty.alias("run")))
    shared = plans.select("conv_id", "total", F.inline(F.concat(root, "base_heads"))).select("conv_id", F.col("at").alias("depth"), "run.*", (F.col("at") == F.col("total")).alias("ends"))

    def last_run(heads: str, length: str, name: str) -> Column:
        return F.coalesce(F.get(heads, F.col(length) - 1)["run"][name], F.lit(0))

    # What stands before a conversation's own turns, less what stood there at first.
    swap = [F.pmod(last_run("base_heads", "taken", f"h{w}") - last_run("heads", "head", f"h{w}"), F.lit(PRIME)).alias(f"swap{w}") for w in HASHES]
    later = turns.join(plans.select("conv_id", "head", "taken", "total", *swap), "conv_id").where("at > head")
    depth = F.col("taken") + F.col("at") - F.col("head")

    def moved(which: int) -> Column:
        back = pow(base_number(seed, which), -1, PRIME)
        power = product(F.col(f"p{which}"), F.element_at(F.lit([pow(back, k, PRIME) for k in range(longest_head + 1)]), F.col("head") + 1))
        return joined(F.col(f"swap{which}"), F.col(f"h{which}"), power).alias(f"h{which}")

    return shared.union(later.select("conv_id", depth.alias("depth"), moved(1), moved(2), "x1", "x2", "size", (depth == F.col("total")).alias("ends")))


def nodes_of(prefixes: DataFrame, seed: int) -> DataFrame:
    """Nodes with their smallest member ``conv_id``, ``n_convs``, ``size`` and the fingerprint ``b1``, ``b2`` of the node above."""
    above = [product(F.pmod(F.col(f"h{w}") - F.col(f"x{w}"), F.lit(PRIME)), F.lit(pow(base_number(seed, w), -1, PRIME))).alias(f"b{w}") for w in HASHES]
    return prefixes.groupBy("depth", "h1", "h2", "x1", "x2", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select("*", *above)


def chain_totals(chains: DataFrame, measures: list[str]) -> DataFrame:
    """``chains`` with each measure summed over the chain and all that hang below it.

    ``above`` is the chain that a chain hangs on. In each round a chain adds what its partial sums lack and looks
    twice as far up.
    """
    chains = reliable_checkpoint(chains.withColumn("up", F.col("above")))
    while not chains.where("up is not null").isEmpty():
        below = chains.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(*[F.sum(m).alias(f"{m}_below") for m in measures])
        further = chains.select(F.col("conv_id").alias("up"), F.col("up").alias("further"))
        sums = [(F.col(m) + F.coalesce(f"{m}_below", F.lit(0))).alias(m) for m in measures]
        kept = [name for name in chains.columns if name not in (*measures, "up")]
        chains = reliable_checkpoint(chains.join(below, "conv_id", "left").join(further, "up", "left").select(*kept, *sums, F.col("further").alias("up")))
    return chains.drop("up")


def sums_below(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """``nodes`` with each measure summed over the node and all deeper ones of the same ``conv_id``."""
    nodes = nodes.withColumn("block", F.floor(F.col("depth") / BLOCK))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("conv_id", "block").agg(*[F.sum(m).alias(f"{m}_block") for m in measures])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.sum(f"{m}_block").over(deeper), F.lit(0)).alias(f"{m}_deeper") for m in measures])
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    kept = [name for name in nodes.columns if name not in (*measures, "block")]
    return nodes.join(blocks, ["conv_id", "block"]).select(*kept, *[(F.sum(m).over(within) + F.col(f"{m}_deeper")).alias(m) for m in measures])


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation numbers, joined by commas, that end at each node.

    Numbers are joined in blocks first; one task then reads a node's blocks in order and keeps only the running hash.
    """
    key = ["depth", "h1", "h2"]
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda conv: conv.cast("string")), ",")
    blocks = ends.groupBy(*key, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*[pa.array([part], pa.int64()) for part in last], pa.array([state.hexdigest()])], [*key, "ends_sha256"])

        for batch in batches:
            done = []
            for *node, _, text in zip(*(column.to_pylist() for column in batch.columns)):
                if node == last:
                    state.update(b",")
                else:
                    done += [row()] if last else []
                    last, state = node, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if last:
            yield row()

    return blocks.repartition(*key).sortWithinPartitions(*key, "block").mapInArrow(hashed, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations, one row each.

    A conversation becomes the first ``head`` turns (0 to ``longest_head``) of conversation ``base`` and its own turns after its first ``head``;
    both columns are worked out from ``conv_id``. A base with fewer turns gives all it has, and a missing one none.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above. ``n_convs`` counts members, ``n_children`` the nodes right below,
    ``n_leaves`` the childless nodes of the subtree, and ``saved_tokens`` the code points that its turns need not be stored or read again.
    ``ends_sha256`` stands for the conversations that end here. Repeated rows are turns of their own. An empty table has no nodes.
    """
    for seed in count(1):
        turns = numbered_turns(conversations, seed)
        if ambiguous(turns):
            continue
        prefixes = reliable_checkpoint(members(fingerprinted(turns, seed), base, head, longest_head, seed))
        nodes = reliable_checkpoint(nodes_of(prefixes, seed))
        # The prefix before and the last turn make the fingerprint, so members that agree on the turn agree on both.
        if nodes.groupBy("depth", "h1", "h2").count().where("count > 1").isEmpty():
            return described(nodes, prefixes)


def described(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The trie's nodes with all that ``prefix_trie`` tells about them."""
    key, measures = ["depth", "h1", "h2"], ["n_leaves", "saved_tokens"]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("b1").alias("h1"), F.col("b2").alias("h2")).agg(F.count("*").alias("n_children"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("b1"), F.col("h2").alias("b2"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, key, "left").join(above, ["depth", "b1", "b2"], "left").select(
        *key,
        "conv_id",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    linked = reliable_checkpoint(linked)
    tops = linked.where("parent_conv_id is null or parent_conv_id != conv_id").select("conv_id", F.col("parent_conv_id").alias("above"), (F.col("depth") - 1).alias("hangs_at"))
    chains = chain_totals(linked.groupBy("conv_id").agg(*[F.sum(m).alias(m) for m in measures]).join(tops, "conv_id"), measures)
    hanging = chains.where("above is not null").groupBy(F.col("above").alias("conv_id"), F.col("hangs_at").alias("depth")).agg(*[F.sum(m).alias(f"{m}_hanging") for m in measures])
    kept = [name for name in linked.columns if name not in measures]
    whole = linked.join(hanging, ["conv_id", "depth"], "left").select(*kept, *[(F.col(m) + F.coalesce(f"{m}_hanging", F.lit(0))).alias(m) for m in measures])
    found = sums_below(whole, measures).join(digests(prefixes.where("ends")), key, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *measures, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
