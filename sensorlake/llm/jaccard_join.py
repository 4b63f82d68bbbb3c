"""Self-join documents on the Jaccard similarity of their word shingles.

The algorithm follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Collapse all documents with identical shingle sets into one *node*.
2. Bucket nodes by MinHash band. Nodes that share a bucket are candidate pairs.
3. Compare each candidate pair's signatures band by band, and prune the pair as soon as the
   posterior probability that it meets the threshold falls below the tolerance.
4. Fetch text only for the nodes in the remaining pairs, and verify those pairs exactly.

Large buckets are split into chunks, and tasks process *tiles* of at most two chunks. Each pair is
assigned to its first matching band, so it is verified once. Pairs exist only inside tasks: pruning
tasks emit the nodes whose text is needed, and verification tasks rerun pruning on that subset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from sensorlake.llm import components, minhash
from sensorlake.llm.arrays import pack
from sensorlake.llm.frames import Batches, materialize, text_blocks
from sensorlake.llm.pair_pruning import PairFilters
from sensorlake.scratch import checkpoint, temporary_spills

_SHINGLES_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is a single shingle, so it only matches texts with the same words; null and empty texts are all
    duplicates of each other. Every row is a document, even if its id is null or duplicated. A
    *class* is a connected component of linked documents.

    There are no false positives. With the defaults, the false negative rate is about 1 in 100,000
    for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    n_bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    chunk_nodes: int = 1024
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, class_id, n_links`` for each document.

        ``class_id`` is the smallest id in the class. ``n_links`` is the number of other documents
        linked to this one, including exact duplicates.
        """
        with temporary_spills(docs.sparkSession):
            members, nodes = self._members_and_nodes(docs)
            classified = members.join(
                self._classified(docs, nodes).drop("handle"), "fingerprint"
            )
            id_columns = col("handle.id").alias("doc_id"), col("first.id").alias(
                "class_id"
            )
            return checkpoint(classified.select(*id_columns, "n_links"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each class, preserving all columns of ``docs``."""
        with temporary_spills(docs.sparkSession):
            _, nodes = self._members_and_nodes(docs)
            canonical_nodes = self._classified(docs, nodes).where(
                col("handle") == col("first")
            )
            canonical_handles = checkpoint(canonical_nodes.select("handle"))
        # A canonical row may itself be duplicated. Flat join keys let dropDuplicates reuse the
        # join's partitioning and avoid another shuffle.
        join_keys = {
            "id_hash": xxhash64("handle.id"),
            "checksum": col("handle.checksum"),
        }
        keyed_docs = docs.select(self._handle(), struct("*").alias("doc")).withColumns(
            join_keys
        )
        canonical_docs = keyed_docs.join(
            canonical_handles.withColumns(join_keys), list(join_keys), "semi"
        )
        return canonical_docs.dropDuplicates(list(join_keys)).select("doc.*")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of distinct shingle sets and the document-to-set mapping.

        The first DataFrame has ``left_id, right_id, similarity``, where each set is identified by
        its smallest document id. The second has ``doc_id, set_id``. A group of n near-duplicates
        produces O(n^2) links, so prefer ``classes`` unless you need the individual pairs.
        """
        with temporary_spills(docs.sparkSession):
            members, nodes = self._members_and_nodes(docs)
            tiles = self._tiles_with_texts(docs, nodes)
            id_type = tiles.schema["id"].dataType.simpleString()
            schema = f"one {id_type}, other {id_type}, similarity double"
            pairs = tiles.mapInArrow(self._tests().links, schema)
            pairs = pairs.select(
                least("one", "other"), greatest("one", "other"), "similarity"
            )
            set_ids = nodes.select("fingerprint", col("handle.id").alias("set_id"))
            members = members.join(set_ids, "fingerprint").select("handle.id", "set_id")
            return (
                checkpoint(pairs.toDF("left_id", "right_id", "similarity")),
                checkpoint(members.toDF("doc_id", "set_id")),
            )

    def _tests(self) -> PairFilters:
        return PairFilters.with_tolerance(
            self.tolerance, self.threshold, self.width, self.n_bands, self.band_size
        )

    def _handle(self) -> Column:
        """Build a row key that tolerates null or duplicate ids and sorts by id, nulls last."""
        doc_id = col(self.id_column)
        checksum = xxhash64(self.text_column).alias("checksum")
        handle = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), checksum)
        return handle.alias("handle")

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            self._handle(), col(self.text_column).cast("string").alias("text")
        )

    def _members_and_nodes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``handle, fingerprint`` per document, and a node row per distinct shingle set."""
        width = self.width
        n_hashes = self.n_bands * self.band_size

        def compute_sketches(batches: Batches) -> Batches:
            for block in text_blocks(batches):
                shingles, sizes = minhash.shingle_sets(block["text"], width)
                yield pa.record_batch(
                    {
                        "handle": block["handle"],
                        "fingerprint": _pack_rows(
                            minhash.fingerprints(shingles, sizes)
                        ),
                        "size": sizes,
                        "signature": _pack_rows(
                            minhash.signatures(shingles, sizes, n_hashes)
                        ),
                    }
                )

        texts = self._texts(docs)
        handle_type = texts.schema["handle"].dataType.simpleString()
        schema = (
            f"handle {handle_type}, fingerprint binary, size bigint, signature binary"
        )
        sketches = materialize(texts.mapInArrow(compute_sketches, schema))
        nodes = sketches.groupBy("fingerprint").agg(
            F.min("handle").alias("handle"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("signature").alias("signature"),
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        return sketches.select("handle", "fingerprint"), nodes

    def _placements(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes that share a bucket to tiles, returning ``node, band, tile, side``.

        A tile contains either one chunk (side 0) or two chunks (sides 1 and 2).
        """
        band_bytes = 2 * self.band_size
        band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
        members = nodes.withColumn(
            "band", explode(lit(list(range(self.n_bands))))
        ).select("node", "band", "size", xxhash64("band", band_values).alias("bucket"))
        load_factor = greatest(
            count("*") / self.chunk_nodes, F.sum("size") / _SHINGLES_PER_CHUNK
        )
        n_chunks = least(count("*"), ceil(load_factor)).alias("n_chunks")
        buckets = members.groupBy("bucket").agg(count("*").alias("n_nodes"), n_chunks)
        # Materializing forces a new shuffle of the buckets, so Spark can split a skewed join.
        candidate_buckets = materialize(
            buckets.where(col("n_nodes") > 1).select("bucket", "n_chunks")
        )
        chunk = pmod(xxhash64("node", "bucket"), "n_chunks")
        other_chunk = col("other")
        return (
            members.join(candidate_buckets, "bucket")
            .withColumn("other", explode(sequence(lit(0), col("n_chunks") - 1)))
            .select(
                "node",
                "band",
                xxhash64(
                    "bucket", least(chunk, other_chunk), greatest(chunk, other_chunk)
                ).alias("tile"),
                when(chunk == other_chunk, 0)
                .when(chunk < other_chunk, 1)
                .otherwise(2)
                .alias("side"),
            )
        )

    def _tiles_with_texts(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Prune each tile's candidate pairs and join the remaining nodes to their text."""

        def partition_by_tile(df: DataFrame) -> DataFrame:
            return df.repartition("tile").sortWithinPartitions("tile", "side")

        candidates = self._placements(nodes).join(
            nodes.select("node", "size", "signature"), "node"
        )
        schema = "node bigint, band int, tile bigint, side int"
        filtered = materialize(
            partition_by_tile(candidates).mapInArrow(self._tests().needed_rows, schema)
        )
        # Join each node to its text once, before replicating it across its tiles.
        tiles_by_node = filtered.groupBy("node").agg(
            collect_list(struct("band", "tile", "side"))
        )
        nodes_to_verify = nodes.drop("fingerprint").join(
            tiles_by_node.toDF("node", "places"), "node"
        )
        nodes_with_text = (
            self._texts(docs).join(nodes_to_verify, "handle").dropDuplicates(["handle"])
        )
        columns = (
            "node",
            "handle.id",
            "copies",
            "size",
            "signature",
            "text",
            inline("places"),
        )
        return partition_by_tile(nodes_with_text.select(*columns))

    def _classified(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return ``fingerprint, handle, n_links, first`` for each node.

        ``first`` is the smallest handle in the node's class.
        """
        schema = "node bigint, root bigint, n_near bigint"
        tiles = self._tiles_with_texts(docs, nodes)
        digests = materialize(tiles.mapInArrow(self._tests().digests, schema))
        roots = components.connected_components(
            digests.where(col("root") < col("node")).select("node", "root")
        )
        neighbour_counts = digests.groupBy("node").agg(F.sum("n_near").alias("n_near"))
        labelled_nodes = materialize(
            nodes.join(
                neighbour_counts.join(roots, "node", "left"), "node", "left"
            ).select(
                "fingerprint",
                "handle",
                (col("copies") - 1 + zeroifnull("n_near")).alias("n_links"),
                coalesce("root", "node").alias("root"),
            )
        )
        canonical_handles = (
            labelled_nodes.where(col("n_links") > 0)
            .groupBy("root")
            .agg(F.min("handle"))
        )
        joined = labelled_nodes.join(
            materialize(canonical_handles.toDF("root", "first")), "root", "left"
        )
        return joined.withColumn("first", coalesce("first", "handle")).drop("root")


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    n_rows, n_columns = matrix.shape
    return pack(matrix.ravel(), np.full(n_rows, n_columns))
