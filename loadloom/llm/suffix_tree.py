"""Score texts with a word-level probabilistic suffix tree trained on the corpus itself.

Each node is a context (the words preceding a token), and its parent is the same context without the oldest word. A
context is retained if its next-word distribution diverges from its parent's. Each distribution is interpolated with
the parent's, and the root uses add-one smoothing. A token is predicted from the longest retained context that
precedes it. See Ron, Singer and Tishby, "The power of amnesia" (1996).

The tree grows with the corpus, so it is never materialized on one machine. It is trained and applied one level at a
time. Each chunk of texts emits its distinct (context, next word) pairs as requests. These are shuffled into buckets by
context, counted and evaluated, and the responses are shuffled back to the chunk. A pair becomes the context of the
next token one level down, so its count also determines whether that level needs to be requested. To handle skew, very
frequent contexts are split across buckets by next word.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.batches import (
    split_by_text_size,
    to_object_array,
    rebatch_by_key,
    hash_words,
)
from loadloom.llm.packing import pack_arrays, unpack
from loadloom.llm.ragged import (
    HASH_MULTIPLIER,
    Ragged,
    lengths_to_bounds,
    run_start_mask,
)
from loadloom.llm.tables import store, select_clean_texts
from loadloom.sources.scratch import scratch_folder

# Candidate weights for interpolating a context's distribution with its parent's. Choice 0 prunes the context.
INTERPOLATION_WEIGHTS = np.array([0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97])
_WEIGHT_CHOICES = np.append(0, INTERPOLATION_WEIGHTS)
_END_TOKEN = np.uint64(1)
_SHARDS_PER_BUCKET = 24
# Tasks hold the weight choices of split contexts in memory, so the shard size grows to stay within this per-level cap.
_MAX_SPLIT_CONTEXTS = 1_000_000
# Sentinel depth for a chunk's own tokens, which sorts them before the responses of every level.
_TOKENS_BUCKET = -1

_MESSAGE_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "bucket": pa.int64(), "packed": pa.binary()}
)
_SUM_FIELDS = {
    "n_words": pa.int64(),
    "context": pa.int64(),
    "total": pa.int64(),
    "excess": pa.list_(pa.float64()),
}
_RESPONSE_SCHEMA = pa.schema([*_MESSAGE_SCHEMA, *_SUM_FIELDS.items()])
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "held_out": pa.bool_()}
    | dict.fromkeys(("n_tokens", "n_known", "train_tokens"), pa.int64())
    | dict.fromkeys(("base_score", "score"), pa.float64())
)


class _CorpusStats(NamedTuple):
    """State sent to every task: corpus sizes, pruning thresholds and retained split contexts per depth (`divided`)."""

    n_tokens: int
    n_train: int
    shard_tokens: int
    min_count: int
    min_divergence: float
    n_words: int = 0
    divided: tuple[pd.Series, ...] = ()

    @property
    def buckets(self) -> int:
        return self.n_tokens // (_SHARDS_PER_BUCKET * self.shard_tokens) + 1

    def shards(self, totals: np.ndarray) -> np.ndarray:
        """Return the number of shards for each context, given its count in the training data."""
        shard_size = max(self.shard_tokens, self.n_tokens / _MAX_SPLIT_CONTEXTS)
        return (totals * (self.n_tokens / max(self.n_train, 1) / shard_size)).astype(
            int
        ) + 1

    def choose(self, excess: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Choose each context's weight by its leave-one-out log-likelihood gain over its parent, or 0 to prune it.

        `excess` holds, per weight, the gain contributed by words that follow the context more than once.
        """
        gains = excess + np.outer(totals, np.log(1 - INTERPOLATION_WEIGHTS))
        # The gain per token estimates the Kullback-Leibler divergence. The log term is the BIC penalty for a parameter.
        diverges = gains.max(axis=1) > np.maximum(
            self.min_divergence * totals, math.log(self.n_train + 1) / 2
        )
        return (gains.argmax(axis=1) + 1) * diverges


def _scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Scatter `values` into a zero-filled array at `indices`. Values that share an index must be equal."""
    result = np.zeros(size, values.dtype)
    result[indices] = values
    return result


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    return _scatter(np.arange(len(order)), order, len(order))


def _run_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(run_start_mask(values)), len(values)])
    ]


def _concat_messages(messages: Sequence[list[np.ndarray]]) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*messages))


def _apply_per_group(
    rows: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Group messages by the first of `sort_cols` (chunk or bucket) and call `func` on each sorted group."""

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_key(batches, sort_cols[0]):
            yield from (
                func(batch[group])
                for group in _run_slices(batch[sort_cols[0]].to_numpy())
            )

    return (
        rows.repartition(sort_cols[0])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(map_groups, from_arrow_schema(schema))
    )


def _build_chunk(
    docs: Sequence[pa.RecordBatch], words: Sequence[Ragged]
) -> pa.RecordBatch:
    """Pack texts into one row: the distinct `words` with their training counts, and `tokens` as indices into them."""
    ids, train = pa.concat_batches(docs).columns
    lengths = np.concatenate([part.lengths for part in words])
    codes, hashes = pd.factorize(
        np.insert(
            np.concatenate([part.values for part in words]),
            np.cumsum(lengths),
            _END_TOKEN,
        )
    )
    order = np.argsort(hashes)
    counts = np.bincount(
        codes[to_object_array(train).repeat(lengths + 1)], minlength=len(hashes)
    )
    tokens = pack_arrays(
        ids.fill_null(0),
        to_object_array(ids.is_null()),
        to_object_array(train),
        lengths + 1,
        _invert_permutation(order)[codes],
    )
    vocabulary = pack_arrays(hashes[order].view(np.int64), counts[order])
    return pa.record_batch(
        {
            "n_tokens": [len(codes)],
            "n_train": [counts.sum()],
            "tokens": [tokens],
            "words": [vocabulary],
        }
    )


def _tokenize(
    chunk_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    docs, words = [], []
    for batch in split_by_text_size(batches, chunk_tokens):
        docs.append(batch.drop_columns("text"))
        words.append(hash_words(batch["text"]))
        if sum(len(part) + len(part.values) for part in words) >= chunk_tokens:
            yield _build_chunk(docs, words)
            docs, words = [], []
    if docs:
        yield _build_chunk(docs, words)


def _build_word_requests(
    corpus: _CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each chunk's words into buckets by hash, so responses come back in the chunk's word order."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        hashes, counts = unpack(row["words"])
        buckets = ((hashes.view(np.uint64) >> 32) * corpus.buckets >> 32).view(np.int64)
        requests = (
            {
                "bucket": buckets[run.start],
                "packed": pack_arrays(hashes[run], counts[run]),
            }
            for run in _run_slices(buckets)
        )
        yield pa.RecordBatch.from_pylist(
            [row | request for request in requests], _MESSAGE_SCHEMA
        )


def _build_response(
    asked: pa.RecordBatch, answers: Iterable[bytes], partial_sums: Iterable[dict]
) -> pa.RecordBatch:
    headers = asked.drop_columns("packed").to_pylist()
    rows = (
        header | {"packed": packed}
        for header, packed in zip(headers, answers, strict=True)
    )
    return pa.RecordBatch.from_pylist([*rows, *partial_sums], _RESPONSE_SCHEMA)


def _count_words(asked: pa.RecordBatch) -> pa.RecordBatch:
    """Return the total count of each word in a bucket, and a bucket-local ID that replaces its hash from here on."""
    messages = list(map(unpack, to_object_array(asked["packed"])))
    hashes, counts = _concat_messages(messages)
    word_ids, _ = pd.factorize(hashes)
    totals = np.bincount(word_ids, counts)
    ids_by_request = Ragged(
        word_ids,
        lengths_to_bounds([len(request_hashes) for request_hashes, _ in messages]),
    )
    return _build_response(
        asked,
        (pack_arrays(totals[ids], ids) for ids in ids_by_request),
        [{"n_words": np.count_nonzero(totals)}],
    )


def _evaluate_contexts(corpus: _CorpusStats, asked: pa.RecordBatch) -> pa.RecordBatch:
    """Return a bucket's pair counts and context weight choices. Split contexts emit partial sums instead of a choice."""
    messages = list(map(unpack, to_object_array(asked["packed"])))
    keys, sizes, split_totals, parent_totals, words, counts, parent_counts = (
        _concat_messages(messages)
    )
    codes, contexts = pd.factorize(keys)
    pair_codes, pairs = pd.factorize(words * len(contexts) + codes.repeat(sizes))
    pair_counts, nodes = np.bincount(pair_codes, counts), pairs % len(contexts)
    context_split_totals = _scatter(split_totals, codes, len(contexts))
    totals = np.maximum(np.bincount(nodes, pair_counts), context_split_totals)

    repeated = np.flatnonzero(pair_counts > 1)
    scales = (_scatter(parent_totals, codes, len(contexts)) - 1) / np.maximum(
        totals - 1, 1
    )
    repeated_counts, nodes = pair_counts[repeated], nodes[repeated]
    ratios = (
        scales[nodes]
        * (repeated_counts - 1)
        / (_scatter(parent_counts, pair_codes, len(pairs))[repeated] - 1)
    )
    terms = (
        repeated_counts * np.log1p(ratios * (weight / (1 - weight)))
        for weight in INTERPOLATION_WEIGHTS
    )
    excess = np.column_stack(
        [np.bincount(nodes, term, len(contexts)) for term in terms]
    )
    choices = corpus.choose(excess, totals) * (context_split_totals == 0)

    contexts_by_request = Ragged(
        codes, lengths_to_bounds([len(message[0]) for message in messages])
    )
    pairs_by_request = Ragged(
        pair_codes, lengths_to_bounds([len(message[-1]) for message in messages])
    )
    responses = (
        pack_arrays(pair_counts[pair_ids], choices[context_ids])
        for pair_ids, context_ids in zip(
            pairs_by_request, contexts_by_request, strict=True
        )
    )
    partial_sums = (
        {
            "context": contexts[i],
            "total": context_split_totals[i],
            "excess": excess[i].tolist(),
        }
        for i in context_split_totals.nonzero()[0]
    )
    return _build_response(asked, responses, partial_sums)


class _TreeTraversal:
    """Traversal state for one chunk's tokens, advanced to the deepest level that has responses.

    Attributes:
        places: Positions of the tokens whose context at the current depth is frequent enough to evaluate.
        keys, totals, parent_totals: Per context: its 64-bit hash, its count and its parent's count.
        nodes, words, shorter, buckets: Per distinct pair, in request order: the context index, the next word, that
            word's count after the parent context, and the bucket that counts the pair.
        pair_of: The pair index for each position in `places`.
    """

    def __init__(self, corpus: _CorpusStats, messages: pa.RecordBatch):
        self.corpus = corpus
        self.chunk = messages["chunk"][0].as_py()
        payloads = defaultdict(dict)
        for row in messages.to_pylist():
            payloads[row["depth"]][row["bucket"]] = unpack(row["packed"])
        self.doc_ids, self.unnamed, self.train, lengths, codes = payloads.pop(
            _TOKENS_BUCKET
        )[0]
        vocabulary = [
            (word_counts, local_ids * corpus.buckets + bucket)
            for bucket, (word_counts, local_ids) in payloads.pop(0).items()
        ]
        counts, ids = _concat_messages(vocabulary)
        self.tokens = Ragged(codes, lengths_to_bounds(lengths))
        self.counts = counts[codes]
        self.ids, self.chances = ids, self._base()

        # The root context is empty, so each pair is just a word.
        self.places = np.arange(len(codes))
        self.pair_of = codes
        self.nodes = np.zeros_like(ids)
        self.words = ids
        self.keys = np.zeros(1, int)
        self.totals = np.array([corpus.n_train])
        self.own, self.depth = counts, 0
        for split_choices in corpus.divided:
            self._descend()
            self._apply(list(payloads.pop(self.depth, {}).values()), split_choices)

    def questions(self) -> pa.RecordBatch:
        """Build the requests for the next level: its pairs, with their counts in this chunk's training texts."""
        self._descend()
        train_pairs = self.pair_of[
            self.train.astype(bool).repeat(self.tokens.lengths)[self.places]
        ]
        counts = np.bincount(train_pairs, minlength=len(self.nodes))
        rows = []
        split_totals = self.totals * (self.corpus.shards(self.totals) > 1)
        for run in _run_slices(self.buckets):
            starts = np.flatnonzero(run_start_mask(self.nodes[run]))
            nodes = self.nodes[run][starts]
            sizes = np.diff(starts, append=run.stop - run.start)
            context_arrays = (
                self.keys[nodes],
                sizes,
                split_totals[nodes],
                self.parent_totals[nodes],
            )
            packed = pack_arrays(
                *context_arrays, self.words[run], counts[run], self.shorter[run]
            )
            rows.append(
                {
                    "chunk": self.chunk,
                    "bucket": self.buckets[run.start],
                    "packed": packed,
                }
            )
        return pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)

    def scores(self) -> pa.RecordBatch:
        doc_columns = pa.array(self.doc_ids, mask=self.unnamed > 0), self.train == 0
        counts = (
            self.tokens.lengths,
            self.tokens.sum(self.counts > 0),
            np.full(len(self.tokens), self.corpus.n_train),
        )
        log_probs = (
            self.tokens.sum(np.log10(probs)) for probs in (self._base(), self.chances)
        )
        return pa.record_batch(
            [*doc_columns, *counts, *log_probs], schema=_SCORE_SCHEMA
        )

    def _base(self) -> np.ndarray:
        return (self.counts + 1) / (self.corpus.n_train + self.corpus.n_words + 1)

    def _descend(self) -> None:
        """Advance one level, making each frequent pair the context of the next token.

        Each text is treated as preceded by an end token, and contexts never extend further back than that.
        """
        prev_pairs = np.roll(self.pair_of, 1)
        is_active = (self.own >= self.corpus.min_count)[prev_pairs]
        if self.depth:
            is_text_start = _scatter(
                np.array(True), self.tokens.bounds[:-1], len(self.tokens.values)
            )
            is_active &= (np.diff(self.places, prepend=-2) == 1) & ~is_text_start[
                self.places
            ]
        positions = self.places[is_active]
        parent_pairs = self.pair_of[is_active]
        is_context = _scatter(np.array(True), prev_pairs[is_active], len(self.own))
        contexts = np.flatnonzero(is_context)
        node_codes = (np.cumsum(is_context) - 1)[prev_pairs[is_active]]
        # The root's key is 0, so a one-word context's key is its word ID, which is much smaller to shuffle than a hash.
        mixed = self.keys[self.nodes[contexts]].view(np.uint64) * HASH_MULTIPLIER
        self.parent_totals = _scatter(
            self.totals[self.nodes][parent_pairs], node_codes, len(contexts)
        )
        self.keys, self.totals = (mixed ^ mixed >> 32).view(np.int64) + self.words[
            contexts
        ], self.own[contexts]

        pair_codes, pairs = pd.factorize(
            node_codes << 32 | self.tokens.values[positions]
        )
        nodes = pairs >> 32
        words = self.ids[pairs & 0xFFFFFFFF]
        n_buckets = self.corpus.buckets
        shards = (words.view(np.uint64) * HASH_MULTIPLIER >> 32).view(
            np.int64
        ) % self.corpus.shards(self.totals)[nodes]
        buckets = ((self.keys % n_buckets)[nodes] + shards) % n_buckets
        order = np.argsort(buckets << 32 | nodes, kind="stable")
        self.nodes, self.words, self.buckets = (
            nodes[order],
            words[order],
            buckets[order],
        )
        self.places, self.pair_of, self.depth = (
            positions,
            _invert_permutation(order)[pair_codes],
            self.depth + 1,
        )
        self.shorter = _scatter(self.own[parent_pairs], self.pair_of, len(pairs))

    def _apply(self, answers: list[list[np.ndarray]], divided: pd.Series) -> None:
        """Interpolate each token's probability with its context's estimate, if the context is retained."""
        self.own, bucket_choices = _concat_messages(
            answers or [[self.nodes, self.nodes]]
        )
        choices = divided.reindex(self.keys, fill_value=0).to_numpy(int)
        choices = choices + _scatter(
            bucket_choices,
            self.nodes[run_start_mask(self.buckets << 32 | self.nodes)],
            len(choices),
        )
        weights = _WEIGHT_CHOICES[choices][self.nodes]
        context_probs = self.own / self.totals[self.nodes]
        is_retained = (weights > 0)[self.pair_of]
        positions = self.places[is_retained]
        pairs = self.pair_of[is_retained]
        self.chances[positions] += weights[pairs] * (
            context_probs[pairs] - self.chances[positions]
        )


def _divided_choices(corpus: _CorpusStats, answers: DataFrame) -> pd.Series:
    """Evaluate a level's split contexts and return the weight choices of the retained ones, indexed by context key."""

    def choose_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choices = corpus.choose(
                np.column_stack(batch.columns[2:]), batch["total"].to_numpy()
            )
            yield pa.record_batch(
                {"context": batch["context"], "choice": choices}
            ).filter(choices > 0)

    sums = (F.sum(col("excess")[i]) for i in range(len(INTERPOLATION_WEIGHTS)))
    aggregated_df = (
        answers.where("context IS NOT NULL").groupBy("context", "total").agg(*sums)
    )
    contexts, choices = map(
        np.asarray,
        aggregated_df.mapInArrow(choose_weights, "context long, choice long")
        .toArrow()
        .columns,
    )
    return pd.Series(choices, contexts)


def _traverse_chunks(
    messages: DataFrame, corpus: _CorpusStats, emit: Callable, schema: pa.Schema
) -> DataFrame:
    return _apply_per_group(
        messages,
        ["chunk", "depth", "bucket"],
        lambda group: emit(_TreeTraversal(corpus, group)),
        schema,
    )


def _responses_to_messages(answers: DataFrame, depth: int) -> DataFrame:
    return answers.where("chunk IS NOT NULL").select(
        *_MESSAGE_SCHEMA.names, lit(depth).alias("depth")
    )


def score_texts(
    docs: DataFrame,
    train: Column | bool = True,
    max_depth: int = 4,
    min_divergence: float = 0.005,
    min_count: int = 20,
    chunk_tokens: int = 1 << 20,
    shard_tokens: int = 1 << 16,
) -> DataFrame:
    """Train on the documents where `train` is true, then score every document.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token. The result has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide training token
    count), and the text's log10 probability under the root alone (`base_score`) and the full tree (`score`). Words and
    contexts are identified by 64-bit hashes.

    A null or empty text consists of just the end token. Rows where `train` is null are held out, and all scores are 0
    if there are no training rows. Each input row is counted once and produces one output row, even if its ID is null
    or duplicated. Extra columns not referenced by `train` are ignored, regardless of their names.

    Args:
        max_depth: Maximum number of words in a context.
        min_divergence: Minimum divergence from the parent for a context to be retained, in nats per token.
        min_count: Minimum training count for a context to be evaluated, regardless of corpus size. A few duplicates of
            a text make all of its contexts look deterministic. Use 2 to evaluate every context that could be retained.
        chunk_tokens: Approximate number of tokens a task processes at once, in whole texts. Does not affect the result.
        shard_tokens: Approximate token count above which a context is split into shards. Does not affect the result.
    """
    texts = select_clean_texts(docs, coalesce(lit(train), lit(False)).alias("train"))
    schema = "n_tokens long, n_train long, tokens binary, words binary"
    chunks = texts.mapInArrow(partial(_tokenize, chunk_tokens), schema)
    # Word hashes take as much space as all the tokens, and are only needed until word IDs have been assigned.
    with scratch_folder(docs.sparkSession) as scratch_dir:
        chunks.withColumn("chunk", monotonically_increasing_id()).write.parquet(
            scratch_dir, compression="none"
        )
        chunks = docs.sparkSession.read.parquet(scratch_dir)
        token_counts = chunks.agg(F.sum("n_tokens"), F.sum("n_train")).fillna(0).first()
        corpus = _CorpusStats(
            *token_counts, shard_tokens, max(min_count, 2), min_divergence
        )
        chunk_words = chunks.select("chunk", "words")
        requests = chunk_words.mapInArrow(
            partial(_build_word_requests, corpus), from_arrow_schema(_MESSAGE_SCHEMA)
        )
        responses = store(
            _apply_per_group(
                requests, ["bucket", "chunk"], _count_words, _RESPONSE_SCHEMA
            )
        )
        messages = _responses_to_messages(
            store(chunks.selectExpr("chunk", "0L AS bucket", "tokens AS packed")),
            _TOKENS_BUCKET,
        )
    messages = messages.union(_responses_to_messages(responses, 0))
    corpus = corpus._replace(n_words=responses.agg(F.sum("n_words")).first()[0] or 0)

    for depth in range(1, max_depth + 1):
        requests = _traverse_chunks(
            messages, corpus, _TreeTraversal.questions, _MESSAGE_SCHEMA
        )
        responses = store(
            _apply_per_group(
                requests,
                ["bucket", "chunk"],
                partial(_evaluate_contexts, corpus),
                _RESPONSE_SCHEMA,
            )
        )
        messages = messages.union(_responses_to_messages(responses, depth))
        corpus = corpus._replace(
            divided=(*corpus.divided, _divided_choices(corpus, responses))
        )
    return _traverse_chunks(messages, corpus, _TreeTraversal.scores, _SCORE_SCHEMA)
