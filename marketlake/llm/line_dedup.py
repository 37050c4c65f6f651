"""Corpus-wide removal of near-duplicate lines with MinHash LSH.

1. Compute a MinHash signature from each line's character shingles and split it into bands.
2. Treat lines that share a band as candidates. Bands with the same minimum line hash form one
   bucket, so near-duplicates that share many bands are still compared only once or twice.
3. Compute exact Jaccard similarity within each bucket, salting skewed buckets into parts. If a
   skewed bucket holds many dissimilar lines, re-bucket them by their rarest shingles.
4. Merge the verified edges with union-find and keep the first line of each connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import as_binary
from marketlake.llm.components import (
    EDGES_SCHEMA,
    Edges,
    connected_components,
    find_skewed_buckets,
    explode_salts,
    salt_buckets,
    exclude_dominant_component,
    streaming_union_find,
)
from marketlake.llm.frames import (
    DOCUMENT_KEY_COLS,
    Batches,
    iter_blocks,
    repartition_and_sort,
    add_batch_columns,
    document_key,
    map_batches,
    checkpoint_with_metrics,
    settled,
    iter_group_batches,
    join_document_results,
)
from marketlake.llm.line_index import LOCATION_COLS, index_lines
from marketlake.llm.minhash import LineSimilarity, find_similar_pairs
from marketlake.llm.prefix_filter import prefix_buckets
from marketlake.operators.joins import adaptive_join
from marketlake.session import BoundedDataFrame

_VERIFY_BLOCK_BYTES = 1 << 17

# Each round of outlier comparisons scans the bucket once. Re-bucketing costs more than a few scans.
_MAX_ROUNDS = 4


def remove_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    lines_per_part: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines, keeping the first of each transitive cluster of equal or similar lines.

    Lines are split on line feeds. Blank lines are always kept, and lines shorter than a shingle
    only match exact duplicates. Overwrites the text column and adds `n_lines` and
    `n_removed_lines`, which count non-blank lines. Null texts stay null. Rows with the same id and
    text are treated as one document and get the same result. `lines_per_part` bounds per-task
    memory. It never causes a missed match, though re-bucketing also finds the rare matches that
    LSH banding missed among the re-bucketed lines.
    """
    text = F.col(text_col).cast("string").alias("text")
    texts = docs.select(*document_key(id_col, text_col), text)
    index = index_lines(texts, similarity)
    bucketed = settled(_candidate_buckets(index.bands)).rows
    candidates = settled(
        _fetch_lines(index.firsts.join(bucketed, "hash", "left_semi"), texts)
    ).rows
    components = _CandidateVerifier(candidates, similarity, lines_per_part).components(
        bucketed
    )
    duplicates = index.repeats.union(_duplicate_locations(candidates, components))
    duplicates_by_doc = duplicates.groupBy(DOCUMENT_KEY_COLS).agg(
        F.collect_set("number").alias("found")
    )
    joined, duplicates_col = join_document_results(
        docs, duplicates_by_doc, id_col, text_col
    )
    output_schema = f"`{text_col}` string, n_lines long, n_removed_lines long"
    return add_batch_columns(
        joined, [text_col, duplicates_col], _remove_lines, output_schema
    ).drop(duplicates_col)


def _candidate_buckets(bands: DataFrame) -> DataFrame:
    """Return the distinct (`bucket`, `hash`) pairs that assign candidate lines to buckets."""
    band_buckets = bands.groupBy("band").agg(
        F.min(F.array_min("hashes")).alias("bucket")
    )
    bucketed = bands.join(band_buckets, "band")
    return bucketed.select("bucket", F.explode("hashes").alias("hash")).distinct()


def _fetch_lines(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the lines at `locations` with their `hash`, `place`, `weight` (KiB) and unique `node`."""
    locations_by_doc = locations.groupBy(DOCUMENT_KEY_COLS).agg(
        F.collect_list(F.struct("number", "hash", "size")).alias("wanted")
    )
    return (
        texts.join(locations_by_doc, DOCUMENT_KEY_COLS)
        .dropDuplicates(DOCUMENT_KEY_COLS)
        .select(*DOCUMENT_KEY_COLS, F.split("text", "\n").alias("lines"), "wanted")
        .select(*DOCUMENT_KEY_COLS, "lines", F.inline("wanted"))
        .select(
            "hash",
            F.struct(*LOCATION_COLS).alias("place"),
            F.ceil(F.col("size") / 1024).alias("weight"),
            F.monotonically_increasing_id().alias("node"),
            F.get("lines", "number").alias("line"),
        )
    )


def _duplicate_locations(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the locations of all candidates except the first in each component."""
    locations = candidates.join(components, "node", "left").select(
        F.coalesce("root", "node").alias("root"), "place"
    )
    first_locations = locations.groupBy("root").agg(F.min("place").alias("place"))
    return candidates.join(first_locations, "place", "left_anti").select("place.*")


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> list:
    cleaned_texts = []
    line_counts = []
    removed_counts = []
    for text, line_numbers in zip(
        as_binary(texts).to_numpy(False), numbers.to_pylist()
    ):
        lines, to_remove = text.split(b"\n"), set(line_numbers or ())
        cleaned_texts.append(
            b"\n".join([line for n, line in enumerate(lines) if n not in to_remove])
        )
        line_counts.append(sum(1 for line in lines if line and not line.isspace()))
        removed_counts.append(len(to_remove))
    text_array = pa.array(
        cleaned_texts, pa.binary(), mask=texts.is_null().to_numpy(False)
    )
    return [text_array.view(pa.string()), line_counts, removed_counts]


@dataclass(frozen=True)
class _CandidateVerifier:
    """Compares `candidates` within each bucket, in parts with a total weight of about `limit`."""

    candidates: DataFrame
    similarity: LineSimilarity
    limit: int

    def components(self, bucketed: DataFrame, may_regroup: bool = True) -> DataFrame:
        """Return connected components that link all similar lines sharing a `bucket`."""
        members = self._members(bucketed)
        skewed = find_skewed_buckets(members, F.col("weight"), self.limit)
        members = salt_buckets(members, skewed, "hash")
        # Replicate the line whose hash is the bucket id to every part, to connect its
        # near-duplicates across parts.
        representatives = skewed.rows.select(
            "bucket", explode_salts().alias("part"), F.col("bucket")
        )
        part_members = members.select("bucket", "part", "hash").union(representatives)
        components = connected_components(self._links(part_members, "bucket", "part"))
        if not skewed.count:
            return components

        salted = settled(members.where(F.col("parts") > 1)).rows
        outliers, outlier_count = settled(
            exclude_dominant_component(salted, components)
        )
        if not outlier_count:
            return components
        num_rounds = F.ceil(F.sum("weight") / self.limit).alias("waves")
        is_diverse = F.col("waves") > _MAX_ROUNDS
        rounds, metrics = checkpoint_with_metrics(
            outliers.groupBy("bucket").agg(num_rounds),
            F.count_if(is_diverse).alias("diverse"),
        )
        if may_regroup and metrics["diverse"]:
            diverse_members = adaptive_join(
                salted,
                BoundedDataFrame(rounds.where(is_diverse), metrics["rows"]),
                ["bucket"],
            )
            if (rebucketed := self._regrouped(diverse_members)) is not None:
                components = components.union(
                    self.components(rebucketed, may_regroup=False)
                )
                rounds = rounds.where(~is_diverse)
        cross_part_edges = self._across_parts(
            salted, outliers, BoundedDataFrame(rounds, metrics["rows"])
        )
        return connected_components(components.union(cross_part_edges))

    def _members(self, bucketed: DataFrame) -> DataFrame:
        return settled(
            bucketed.join(self.candidates.drop("place", "line"), "hash")
        ).rows

    def _regrouped(self, diverse_members: DataFrame) -> DataFrame | None:
        """Re-bucket lines with `prefix_buckets`, or return None if that saves no comparisons."""
        lines = self.candidates.join(diverse_members, "hash", "left_semi")
        rebucketed = settled(prefix_buckets(settled(lines).rows, self.similarity)).rows
        weights = (
            self._members(rebucketed)
            .groupBy("bucket")
            .agg(F.sum("weight").alias("weight"))
        )
        (max_rebucketed_cost,) = weights.agg(F.sum(F.pow("weight", 2))).first()
        (scan_cost,) = diverse_members.agg(
            F.sum(F.col("weight") * F.col("waves").cast("double"))
        ).first()
        return (
            rebucketed if (max_rebucketed_cost or 0) < scan_cost * self.limit else None
        )

    def _across_parts(
        self, salted: DataFrame, outliers: DataFrame, rounds: BoundedDataFrame
    ) -> DataFrame:
        """Find edges by comparing `outliers` with every part of their bucket, over `rounds`."""
        replicated_members = adaptive_join(salted, rounds, ["bucket"]).withColumn(
            "wave", explode_salts("waves")
        )
        replicated_outliers = (
            adaptive_join(outliers, rounds, ["bucket"])
            .withColumn("wave", F.pmod("hash", "waves"))
            .withColumn("part", explode_salts())
        )
        return self._links(
            replicated_members.unionByName(replicated_outliers),
            "bucket",
            "part",
            "wave",
        )

    def _links(self, members: DataFrame, *keys: str) -> DataFrame:
        keyed = members.select(F.xxhash64(*keys).alias("group"), "hash")
        lines = keyed.join(self.candidates, "hash").select("group", "node", "line")
        find_edges = partial(_find_partition_edges, similarity=self.similarity)
        return map_batches(
            repartition_and_sort(lines, "group"), find_edges, EDGES_SCHEMA
        )


def _find_partition_edges(
    batches: Batches, similarity: LineSimilarity
) -> Iterator[Edges]:
    """Merge edges across a partition's groups with union-find, emitting at most one per line."""

    def iter_verified_edges() -> Iterator[Edges]:
        for batch, offsets in iter_group_batches(
            iter_blocks(batches, "line", _VERIFY_BLOCK_BYTES), "group"
        ):
            nodes = batch["node"].to_numpy()
            for left, right in find_similar_pairs(batch["line"], offsets, similarity):
                yield nodes[left], nodes[right]

    yield streaming_union_find(iter_verified_edges())
