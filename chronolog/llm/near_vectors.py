"""Near-duplicate embeddings: one navigable small-world graph per shard.

1. Equal vectors form one class, and the classes are dealt to shards at random.
2. Each shard's graph is built in one task. Searches for vectors just as near as asked are
   audited against all vectors of the shard, and the beam is widened until they find them.
3. Every class is looked up in every shard, in tasks of one shard and one part of the
   classes. Cosines are verified in double precision. A task returns the number of links of
   each class, and instead of the links one row for each class that it joins to a group.
4. These rows are joined to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.components import components
from chronolog.llm.navigable_graph import NavigableGraph
from chronolog.llm.tables import Steps, read_documents

SHARD = 100_000  # vectors, some 50 MB with their links at 64 dimensions
LEAST_SHARDS = 4  # so that small tables are also worked on side by side
ROUNDING = 1e-5  # of cosines in single precision
GRAPH = "d int, shard int, ids binary, copies binary, vectors binary, links binary, layers array<binary>, width int"
FOUND = "id long, root long, links long"


def _vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    rows = embeddings.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(least: float):
    def run(rows: pa.Table) -> pa.Table:
        vectors = _unit(_vectors(rows["embedding"]))
        order = np.random.default_rng(5).permutation(len(vectors))
        vectors = vectors[order]
        graph = NavigableGraph(vectors.astype(np.float32))
        number = lambda c: rows[c].to_numpy()[order].tobytes()
        row = {
            "d": rows["d"][0].as_py(),
            "shard": rows["shard"][0].as_py(),
            "ids": number("id"),
            "copies": number("copies"),
            "vectors": vectors.tobytes(),
            "links": graph.links.tobytes(),
            "layers": [layer.tobytes() for layer in graph.layers],
            "width": graph.audited_width(least - ROUNDING),
        }
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4, pa.list_(pa.binary()), pa.int32()]
        return pa.table([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))

    return run


def joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links from a to b."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for end in (a, b, before[a], before[b]):
            np.minimum.at(label, end, low)
        label = label[label]
    return label


def _search(least: float):
    def run(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        if not len(graphs) or not len(queries):
            return pa.table([pa.array([], pa.int64())] * 3, ["id", "root", "links"])
        one = {c: graphs[c][0].as_py() for c in ("ids", "copies", "vectors", "links", "layers", "width")}
        ids, copies = (np.frombuffer(one[c], np.int64) for c in ("ids", "copies"))
        vectors = np.frombuffer(one["vectors"]).reshape(len(ids), -1)
        links = lambda x: np.frombuffer(x, np.int32).reshape(-1, len(one["links"]) // (4 * len(ids)))
        graph = NavigableGraph(vectors.astype(np.float32), links(one["links"]), [links(x) for x in one["layers"]])
        asked, own = _unit(_vectors(queries["embedding"])), queries["id"].to_numpy()
        query, found = graph.within(asked.astype(np.float32), least - ROUNDING, one["width"])
        near = own[query] != ids[found]
        for i in range(0, len(query), 1 << 16):
            part = slice(i, i + (1 << 16))
            near[part] &= np.einsum("ij,ij->i", asked[query[part]], vectors[found[part]]) >= least
        query, found = query[near], found[near]
        nodes, place = np.unique(np.concatenate([own[query], ids[found]]), return_inverse=True)
        root = nodes[joined(place[: len(query)], place[len(query) :], len(nodes))]
        count = np.bincount(query, copies[found], len(own)).astype(np.int64)
        some = np.flatnonzero(count)
        none = lambda n: pa.nulls(n, pa.int64())
        return pa.table(
            [
                pa.chunked_array([pa.array(nodes), pa.array(own[some])]),
                pa.chunked_array([pa.array(root), none(len(some))]),
                pa.chunked_array([none(len(nodes)), pa.array(count[some])]),
            ],
            ["id", "root", "links"],
        )

    return run


def near_vector_groups(vectors: DataFrame, least: float = 0.95, shard_size: int = SHARD) -> DataFrame:
    """Group ``vectors (vec_id, embedding)`` by direction.

    Two vectors are linked if their cosine, in double precision, is ``least`` or more. Returns
    per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable over links) and ``kept`` (whether it is the row's own).
    Links come from graph searches, of which the audit lets one in a hundred go missing.

    A vector that is null, empty or zero, or holds a null, NaN or infinite entry, is linked
    with nothing, and vectors of different lengths aren't compared. Rows that repeat a vec_id
    with different vectors share a component and add up their links. A null vec_id takes part
    only as a copy: it gets the component of its equals, or null. An empty table gives no
    rows; other columns are ignored."""
    spark = vectors.sparkSession
    steps = Steps(spark, "near-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    whole = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    usable = F.coalesce(F.forall("embedding", whole) & F.exists("embedding", lambda c: c != 0), F.lit(False))
    key = lambda seed: F.when(usable, F.xxhash64(F.lit(seed), "embedding"))
    keyed = vectors.select("vec_id", "embedding", key(1).alias("key1"), key(2).alias("key2"))

    same = keyed.where("key1 is not null").groupBy("key1", "key2")
    classes = steps.write(same.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    shards = max(LEAST_SHARDS, -(-classes.count() // shard_size))
    dealt = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(shards)).cast("int")
    one_each = keyed.join(classes, ["key1", "key2"]).where("vec_id = id").dropDuplicates(["key1", "key2"])
    one_each = steps.write(one_each.select("id", "copies", "embedding", F.size("embedding").alias("d"), dealt.alias("shard")), "one-each")

    graphs = steps.write(one_each.repartition(2 * shards, "d", "shard").groupBy("d", "shard").applyInArrow(_build(least), GRAPH), "graphs")
    # Each task gets one shard's graph and one part of the classes, as large as a shard.
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    place = ["d", "shard", "part"]
    queries = one_each.select("id", "embedding", "d", F.col("shard").alias("part"), every.alias("shard"))
    spread = lambda df: df.repartition(2 * shards * shards, *place).groupBy(*place)
    found = spread(queries).cogroup(spread(graphs.select("*", every.alias("part")))).applyInArrow(_search(least), FOUND)
    found = steps.write(found, "found")
    steps.drop("one-each", "graphs")
    groups = components(found.where("root < id").select(F.col("id").alias("a"), F.col("root").alias("b")), steps, "groups")
    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    linked = linked.select(
        "key1",
        "key2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("root"),
    )
    component = F.when(F.col("key1").isNull(), F.col("vec_id")).otherwise(F.col("root"))
    return (
        keyed.drop("embedding")
        .join(linked, ["key1", "key2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's group of near-equal ones."""
    return near_vector_groups(read_documents(spark, data_dir, "embeddings"))
