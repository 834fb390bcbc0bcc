"""Find near-duplicate texts with a multi-index join over MinHash signatures.

A signature has 64 values of 16 bits; two texts agree in each with a
probability equal to the similarity of their shingle sets. Signatures are cut
into 16 chunks of 4 values. Two signatures that differ in at most 31 values
differ in at most one value of some chunk (pigeonhole), so each chunk is
indexed four times with another value left out, and such texts always meet
under a common key. At a similarity of 0.8 a pair differs in more than 31
values about once in ten million.

Texts that meet are not paired with each other. Each links to one text of its
key, links between very different signatures are dropped, and the connected
texts form a cluster. Within clusters the full shingle sets are compared, in
blocks of bounded size, and only links that hold there count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, text_function
from linkweave.llm.components import SavedSteps, connected_components
from linkweave.llm.words import lower_ascii, mix, sequence_hashes, word_hashes

VALUES = 64
CHUNK = 4
VALUE_BITS = 16
#: Texts with fewer equal signature values (a similarity far below the threshold) don't share a cluster by a common key.
CLUSTER_VALUES = 20
#: Shingles of a block; a task compares two blocks at a time.
BLOCK_SHINGLES = 150_000

_SEEDS = np.random.default_rng(5).integers(0, 2**32, VALUES, dtype=np.uint32)
_SKETCH = "struct<n_shingles: bigint, set_a: bigint, set_b: bigint, signature: array<int>>"


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive lower-cased words; all words together if there are fewer."""
    hashes, _, _ = word_hashes(lower_ascii((text or "").encode()))
    if not len(hashes):
        return hashes
    return np.unique(sequence_hashes(hashes, min(size, len(hashes)), seed=min(size, len(hashes))))


def sketch(text: str | None, size: int) -> dict:
    """Number of shingles, a 128-bit digest of the set and its MinHash signature."""
    shingles = shingle_set(text, size)
    out = {"n_shingles": len(shingles), "set_a": 0, "set_b": 0, "signature": None}
    if len(shingles):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(VALUES, 2**32 - 1, np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(least, ((short[i : i + 4096, None] ^ _SEEDS) * np.uint32(0x9E3779B1)).min(axis=0), out=least)
        out["set_a"] = int(mix(shingles).sum().view(np.int64))
        out["set_b"] = int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64))
        out["signature"] = (least & np.uint32(2**VALUE_BITS - 1)).tolist()
    return out


def _index_keys(signature):
    """A key for each chunk and left-out value; it holds the other values themselves."""
    keys = []
    for chunk in range(0, VALUES, CHUNK):
        for left_out in range(CHUNK):
            key = F.lit(chunk + left_out).cast("long")
            for k in range(CHUNK):
                if k != left_out:
                    key = F.shiftleft(key, VALUE_BITS).bitwiseOR(signature[chunk + k].cast("long"))
            keys.append(key)
    return F.array(*keys)


def _linked(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that hold on full shingle sets between the two blocks of one group, enough to connect what they connect."""
    rows = group.to_pylist()
    first, second = rows[0]["first"], rows[0]["second"]
    ids = [r["id"] for r in rows]
    sets = [shingle_set(r["text"], size) for r in rows]
    sizes = np.array([len(s) for s in sets])
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(rows)), sizes)
    holders = holder[np.argsort(shingle, kind="stable")]
    start = np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=len(values)))])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    in_second = np.array([r["block"] == second for r in rows])
    root = np.arange(len(rows))
    links = []
    for i, row in enumerate(rows):
        if row["block"] != first:
            continue
        own = shingle[offsets[i] : offsets[i + 1]]
        lengths = start[own + 1] - start[own]
        places = np.repeat(start[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=len(rows))
        alike = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(alike & in_second & (root != root[i])):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
    return pa.table(
        {"one": pa.array([a for a, _ in links], pa.int64()), "two": pa.array([b for _, b in links], pa.int64())}
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union, directly or in a chain.

    Returns ``(id_col, n_shingles, component_id, kept)``, a row for each input
    row; ``component_id`` is the smallest id of the group and ``kept`` marks its
    row. Ids are whole numbers; equal ids stand for one document. Null and empty
    texts have no shingles and are groups of their own, and so are rows without
    an id, whose ``component_id`` is null.
    """
    steps = SavedSteps(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    draw = text_function(lambda: each(lambda text: sketch(text, shingle_words)), _SKETCH)
    sketches = steps.save(texts.select("id", draw(F.col("text")).alias("s")).select("id", "s.*"), "sketches")

    # Texts with the same shingles count once, by their smallest id.
    linkable = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy("set_a", "set_b").agg(
        F.min(F.struct("id", "n_shingles", "signature")).alias("first")
    )
    classes = steps.save(classes.select("set_a", "set_b", "first.*"), "classes")

    keys = classes.select("id", F.explode(_index_keys(F.col("signature"))).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    met = keys.join(hubs.select("key", "hub"), "key").where("id <> hub").select("id", "hub").distinct()
    signatures = classes.select("id", "signature")
    pairs = met.join(signatures, "id").join(
        signatures.select(F.col("id").alias("hub"), F.col("signature").alias("other")), "hub"
    )
    same = F.size(F.filter(F.zip_with("signature", "other", lambda a, b: a == b), lambda x: x))
    near = pairs.where(same >= CLUSTER_VALUES).select("id", "hub")
    members = connected_components(near, steps, "clusters")
    members = members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())

    sizes = members.join(classes.select("id", "n_shingles"), "id")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    compared = (
        texts.join(placed, "id")
        .dropDuplicates(["id"])
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "text", "component", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    )
    links = compared.groupBy("component", "first", "second").applyInArrow(
        lambda group: _linked(group, shingle_words, percent), "one long, two long"
    )
    found = connected_components(links, steps, "groups")

    of_class = classes.select("set_a", "set_b", F.col("id").alias("first_id")).join(
        found.withColumnRenamed("id", "first_id"), "first_id", "left"
    )
    of_class = of_class.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        sketches.drop("signature")
        .join(of_class, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
