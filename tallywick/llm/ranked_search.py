"""Top-k BM25 retrieval for a set of queries, using exact integer scores.

Each document is a vector of *impacts*, one per query term it contains, and each query is a vector of term
weights, so the score is their inner product. Queries are processed sequentially in blocks of bounded size:

1. Scan the corpus once and write each document's counts of the block's terms. Document text is not shuffled.
2. Compute corpus statistics from those counts, and derive the weights and impacts.
3. Search each partition with ``norm_buckets``, keeping the top ``k`` per query. A first pass over a small
   sample of the corpus sets the initial score thresholds for the second pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.llm.norm_buckets import SparseVectors, TopKInnerProductSearch
from tallywick.llm.tasks import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    normalized_text,
)
from tallywick.llm.words import TokenizedTexts, split_words
from tallywick.sources.scratch import materialize, temporary_folder

# A term is a run of ASCII alphanumeric or non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())

# Target number of term-count entries that a task scores per batch.
_ENTRIES_PER_BATCH = 1 << 20
_FIRST_PASS_SAMPLE_MODULUS = 8
_SENTINEL_ID = np.iinfo(np.int64).max
_HITS_SCHEMA = "query int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths so that only the logarithm needs floats."""

    k1_tenths: int = 12
    b_percent: int = 75

    def weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency of each term, scaled by 1,000."""
        ratios = (
            (2 * n_documents + 2) / (2 * frequency + 1)
            for frequency in doc_frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self,
        term_counts: np.ndarray,
        doc_lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, scaled by 1,000,000."""
        length_norm = (
            100 - self.b_percent + self.b_percent * doc_lengths * n_documents // n_terms
        )
        return (
            1_000_000_000
            * term_counts
            // (1000 * term_counts + self.k1_tenths * length_norm)
        )


@dataclass(frozen=True)
class _QueryBlock:
    """Broadcast state needed to rank a partition's documents against one block of queries."""

    queries: SparseVectors
    bars: np.ndarray | None
    k: int
    model: Bm25Params
    n_documents: int
    n_terms: int


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    model: Bm25Params = Bm25Params(),
    *,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only A-Z are lowercased, query terms count once per occurrence, and a score of 0 is not a match. Ties are
    broken by ascending ``doc_id``, nulls last. Each block holds about ``block_bytes`` of queries and their
    results; nothing else is collected to the driver or broadcast.

    Null and empty texts have no terms: such documents are not counted, and such queries return no hits. Texts
    are never truncated. Duplicate documents are counted and ranked individually. Queries are deduplicated, but
    different texts with the same ``item_id`` are searched separately. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("ask for at least one document per query")
    with temporary_folder(docs.sparkSession) as temp_dir:
        distinct_df = queries.select("item_id", normalized_text()).distinct()
        indexed_df = materialize(
            with_columns(distinct_df, query_id="monotonically_increasing_id()"),
            temp_dir,
        )
        total_bytes = indexed_df.selectExpr(
            f"coalesce(sum(octet_length(text) + {8 * k}), 0)"
        ).first()[0]
        n_blocks = total_bytes // block_bytes + 1
        blocks = (
            indexed_df.filter(f"pmod(xxhash64(query_id), {n_blocks}) = {i}")
            for i in range(n_blocks)
        )
        return union_all(
            [_search_query_block(docs, block, k, model) for block in blocks]
        )


def _search_query_block(
    docs: DataFrame, queries: DataFrame, k: int, model: Bm25Params
) -> DataFrame:
    spark = docs.sparkSession
    query_table = queries.select("query_id", "text").toArrow()
    terms = _tokenize(query_table["text"].combine_chunks())
    broadcasts = [spark.sparkContext.broadcast(terms.distinct)]
    with temporary_folder(spark) as temp_dir:
        counts_df = _write_term_counts(docs, broadcasts[0], f"{temp_dir}/counts")
        n_documents, n_terms = counts_df.selectExpr(
            "count(*)", "coalesce(sum(n_terms), 0)"
        ).first()
        idf = model.weights(
            _collect_document_frequencies(counts_df, len(terms.distinct)), n_documents
        )
        query_tf = _count_terms(terms, np.arange(len(terms.distinct)))
        query_vectors = SparseVectors(
            query_tf.coordinates,
            query_tf.values * idf[query_tf.coordinates],
            query_tf.bounds,
        )

        top_k_dfs, thresholds = [], None
        for pass_index in (0, 1):
            broadcasts.append(
                spark.sparkContext.broadcast(
                    _QueryBlock(
                        query_vectors, thresholds, k, model, n_documents, n_terms
                    )
                )
            )
            candidates_df = map_batches(
                counts_df.filter(f"wave = {pass_index}"),
                partial(_rank_partition, broadcasts[-1]),
                _HITS_SCHEMA,
            )
            top_k_dfs = [
                materialize(
                    _top_k_per_query(union_all([candidates_df, *top_k_dfs]), k),
                    temp_dir,
                )
            ]
            thresholds = (
                _bars(top_k_dfs[0], k, len(query_vectors)) if pass_index == 0 else None
            )

        query_index_df = spark.createDataFrame(
            query_table.select(["query_id"]).append_column(
                "query", [np.arange(len(query_table))]
            )
        )
        hits_df = top_k_dfs[0].join(query_index_df, "query").join(queries, "query_id")
        result_df = materialize(
            hits_df.selectExpr(
                "item_id", "rank", f"nullif(doc_id, {_SENTINEL_ID}) AS doc_id", "score"
            )
        )
    for broadcast in broadcasts:
        broadcast.unpersist()
    return result_df


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _SEPARATORS, lower=True)


def _count_terms(terms: TokenizedTexts, term_ids: np.ndarray) -> SparseVectors:
    """Return a sparse term-frequency vector for each text, skipping terms whose id is -1."""
    row_indices = np.repeat(np.arange(len(terms.counts)), terms.counts)
    coordinates = term_ids[terms.codes]
    in_vocabulary = coordinates >= 0
    packed_keys, counts = np.unique(
        (row_indices[in_vocabulary] << 32) + coordinates[in_vocabulary],
        return_counts=True,
    )
    return SparseVectors(
        packed_keys & 0xFFFFFFFF,
        counts,
        lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=len(terms.counts))),
    )


def _write_term_counts(docs: DataFrame, vocabulary: Broadcast, path: str) -> DataFrame:
    """Write per-document term counts to Parquet, partitioned by search pass (``wave``), and read them back.

    Each row holds ``n_terms``, the in-vocabulary ``terms`` and their ``counts``. Documents with no terms are dropped.
    """

    def count_batch_terms(texts: pa.Array) -> Columns:
        terms = _tokenize(texts)
        doc_tf = _count_terms(
            terms,
            pc.index_in(terms.distinct, vocabulary.value).fill_null(-1).to_numpy(),
        )
        return terms.counts, *(
            to_list_array(part.astype(np.int32), doc_tf.bounds)
            for part in (doc_tf.coordinates, doc_tf.values)
        )

    counts_df = map_texts(
        docs,
        count_batch_terms,
        "n_terms bigint, terms array<int>, counts array<int>",
        ["doc_id"],
    )
    pass_sql = f"int(pmod(xxhash64(doc_id), {_FIRST_PASS_SAMPLE_MODULUS}) > 0)"
    counts_df = with_columns(
        counts_df.filter("n_terms > 0"),
        doc_id=f"coalesce(bigint(doc_id), {_SENTINEL_ID})",
        wave=pass_sql,
    )
    counts_df.write.partitionBy("wave").parquet(path)
    return docs.sparkSession.read.schema(counts_df.schema).parquet(path)


def _collect_document_frequencies(counts_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Collect each term's document frequency. Driver memory is bounded by the block's vocabulary size."""
    frequency_table = (
        counts_df.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[frequency_table["term"].to_numpy()] = frequency_table[
        "count"
    ].to_numpy()
    return frequencies


def _rank_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    block: _QueryBlock = shared.value
    top_k = TopKInnerProductSearch(block.queries, block.k, block.bars)
    for batch in _coalesce_batches(batches):
        sizes = batch["terms"].value_lengths().to_numpy()
        term_counts = batch["counts"].flatten().to_numpy()
        doc_lengths = np.repeat(batch["n_terms"].to_numpy(), sizes)
        impacts = block.model.impacts(
            term_counts.astype(np.int64), doc_lengths, block.n_documents, block.n_terms
        )
        top_k.add(
            SparseVectors(
                batch["terms"].flatten().to_numpy(), impacts, lengths_to_offsets(sizes)
            ),
            batch["doc_id"].to_numpy(),
        )
    yield list(top_k.best)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to the target size, since sorting more vectors together gives more uniform buckets."""
    buffered, n_entries = [], 0
    for batch in batches:
        buffered.append(batch)
        n_entries += len(batch) + len(batch["terms"].flatten())
        if n_entries >= _ENTRIES_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_entries = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Each task emits at most ``k`` rows per query, which bounds the window."""
    rank = aliased_columns(
        rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)"
    )
    return hits_df.select("query", "doc_id", "score", *rank).filter(f"rank <= {k}")


def _bars(top_k_df: DataFrame, k: int, n_queries: int) -> np.ndarray:
    kth_hits = top_k_df.filter(f"rank = {k}").toArrow()
    thresholds = np.zeros(n_queries, np.int64)
    thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    return thresholds
