"""Score documents by masked pseudo-likelihood: the sum of log P(token | left and right context) over all tokens.

Tokens are split on ASCII whitespace and identified by their 64-bit hash. A window network predicts each token's class:
the token itself if it is very frequent, otherwise its suffix bucket. The token's probability within its class comes
from its corpus-wide count. The counts table grows with the corpus, so it is joined to the documents; only the network
and the most frequent tokens are serialized with the tasks.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.arrays import (
    SortedArrayMap,
    map_texts,
    sum_segments,
    iter_text_slices,
)
from factloom.llm.documents import document_key, sanitize_text
from factloom.llm.window_network import MASKED, Batch, WindowNetwork
from factloom.storage import frees_scratch, stage

_N_SUFFIX_BUCKETS = 32
_N_DEDICATED_CLASSES = 32
_N_DEDICATED_INPUTS = 2048
_PADDING_INPUT_ID = _N_DEDICATED_INPUTS + _N_SUFFIX_BUCKETS
_BATCH_TOKENS = 2048
# Count assigned to tokens that do not appear in the training corpus.
_UNSEEN_PSEUDOCOUNT = 0.5


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    `hashes` and `endings` hold the hash and suffix bucket of each distinct token, `numbers` the dictionary index of
    each token occurrence, and `offsets` the text boundaries within `numbers`.
    """

    hashes: np.ndarray
    endings: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """The most frequent tokens, which get dedicated input ids, and the total count of each class."""

    def __init__(self, counts: DataFrame):
        top_tokens = (
            counts.orderBy(F.desc("count"), "token")
            .limit(_N_DEDICATED_INPUTS)
            .select("token", "ending", "count")
        )
        tokens, suffixes, token_counts = (
            np.array(top_tokens.collect(), np.int64).reshape(-1, 3).T
        )
        self.ranks = SortedArrayMap(tokens, np.arange(len(tokens)))
        self.log_counts = np.zeros(_PADDING_INPUT_ID)
        self.log_counts[: len(tokens)] = np.log(token_counts)

        # As in Good-Turing smoothing, use the singleton count to reserve probability mass for unseen tokens.
        self.class_totals = np.ones(_N_DEDICATED_CLASSES + _N_SUFFIX_BUCKETS)
        for suffix, total in (
            counts.groupBy("ending")
            .agg(F.sum("count") + F.count_if(F.col("count") == 1))
            .collect()
        ):
            self.class_totals[_N_DEDICATED_CLASSES + suffix] += total
        for rank, (suffix, count) in enumerate(
            zip(suffixes, token_counts[:_N_DEDICATED_CLASSES])
        ):
            self.class_totals[rank] = count
            self.class_totals[_N_DEDICATED_CLASSES + suffix] -= count
        self.class_shares = self.class_totals / self.class_totals.sum()

    def encode(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the input id and class id of every token."""
        ranks = self.ranks.get(tokens.hashes, _N_DEDICATED_INPUTS)
        inputs = np.where(
            ranks < _N_DEDICATED_INPUTS, ranks, _N_DEDICATED_INPUTS + tokens.endings
        )
        classes = np.where(
            ranks < _N_DEDICATED_CLASSES, ranks, _N_DEDICATED_CLASSES + tokens.endings
        )
        return inputs[tokens.numbers], classes[tokens.numbers]


@dataclass(frozen=True)
class ClassPredictor:
    """The part of the model that is serialized with each task. Its size does not depend on the corpus size."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Score each text. `subtotal` is the log-likelihood excluding the log counts of the `rare` tokens."""
        tokens = _tokenize(texts)
        (inputs, classes), offsets = self.vocabulary.encode(tokens), tokens.offsets
        log_probs = map(
            partial(self.network.log_probabilities, self.weights),
            self._batches(inputs, classes, offsets),
        )
        context_scores = sum_segments(
            np.concatenate(list(log_probs)),
            offsets + self.network.radius * np.arange(len(offsets)),
        )
        prior_scores = sum_segments(
            np.log(self.vocabulary.class_shares)[classes], offsets
        )
        in_class_log_probs = (
            self.vocabulary.log_counts[inputs]
            - np.log(self.vocabulary.class_totals)[classes]
        )
        columns = {
            "n_tokens": pa.array(np.diff(offsets)),
            "subtotal": pa.array(
                context_scores + sum_segments(in_class_log_probs, offsets)
            ),
            "context_gain": pa.array(context_scores - prior_scores),
            "rare": _count_tokens_per_text(tokens, inputs >= _N_DEDICATED_INPUTS),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _batches(
        self, inputs: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Batch]:
        """Yield token batches in order, padding each text so that no context window crosses into another text."""
        radius = self.network.radius
        pad_positions = np.repeat(offsets, radius)
        inputs = np.insert(inputs, pad_positions, _PADDING_INPUT_ID)
        classes = np.insert(classes, pad_positions, MASKED)[radius:]
        inputs = np.append(inputs, [_PADDING_INPUT_ID] * radius)
        for start in range(0, len(classes), _BATCH_TOKENS):
            yield Batch(
                inputs[start : start + _BATCH_TOKENS + 2 * radius],
                classes[start : start + _BATCH_TOKENS],
            )

    def trained_on(self, texts: DataFrame, learning_rate: float) -> "ClassPredictor":
        """Return the predictor after one training pass over the `text` column, which must be non-null."""

        def train_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = map(
                _tokenize, iter_text_slices(batch["text"] for batch in record_batches)
            )
            batches = (
                batch
                for chunk in chunks
                for batch in self._batches(
                    *self.vocabulary.encode(chunk), chunk.offsets
                )
            )
            weights, n_tokens = self.network.train(self.weights, batches, learning_rate)
            if n_tokens:
                yield pa.record_batch({"n_tokens": [n_tokens], "weights": [weights]})

        partition_weights = texts.mapInArrow(
            train_partition, "n_tokens long, weights array<float>"
        )
        by_index = partition_weights.select(
            "n_tokens", F.posexplode("weights").alias("place", "weight")
        ).groupBy("place")
        weighted_mean = F.sum(
            F.col("weight").cast("double") * F.col("n_tokens")
        ) / F.sum("n_tokens")
        weights = (
            by_index.agg(weighted_mean.cast("float").alias("weight"))
            .toArrow()
            .sort_by("place")["weight"]
            .to_numpy()
        )
        return replace(self, weights=weights) if len(weights) else self


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A class predictor and a staged table with the `count` of every distinct `token`."""

    predictor: ClassPredictor
    counts: DataFrame

    @frees_scratch
    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` (natural log) and `perplexity` for every row, in input order.

        `context_gain` is the log-likelihood improvement over a unigram baseline; randomly ordered words show no gain.
        A null text, or one without tokens, has a log-likelihood of 0 and a null perplexity.
        """
        fields = "n_tokens: bigint, subtotal: double, context_gain: double, rare: array<struct<token: bigint, n: int>>"
        df = docs.select(
            "doc_id",
            map_texts(self.predictor.predict, f"struct<{fields}>", "text").alias(
                "found"
            ),
        )
        df = stage(
            df.select("doc_id", "found.*", F.monotonically_increasing_id().alias("row"))
        )

        rare_tokens = df.select("row", F.inline("rare")).join(
            self.counts, "token", "left"
        )
        log_count = F.log(F.coalesce("count", F.lit(_UNSEEN_PSEUDOCOUNT)))
        rare_log_counts = rare_tokens.groupBy("row").agg(
            F.sum(F.col("n") * log_count).alias("log_counts")
        )
        scored = stage(df.drop("rare").join(rare_log_counts, "row", "left"))

        log_likelihood = F.col("subtotal") + F.coalesce("log_counts", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-log_likelihood, F.col("n_tokens")))
        return scored.orderBy("row").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("perplexity"),
            "context_gain",
        )


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    phase_sizes: Sequence[int] = (1, 7),
    epochs: int = 1,
    learning_rate: float = 0.01,
) -> MaskedLanguageModel:
    """Count the tokens in `docs`, then train on every token once per epoch.

    Documents are split by hash into phases with the relative sizes `phase_sizes`. In each phase, all tasks start from
    the same weights and train on their own partition, and the results are averaged, weighted by token count. No text
    is shuffled, so the weights are reproducible for a given input partitioning but vary slightly between partitionings.
    Null and empty texts are ignored; duplicate rows count once per occurrence.
    """
    texts = docs.select(
        sanitize_text().alias("text"),
        F.pmod(F.xxhash64(document_key()), sum(phase_sizes)).alias("lot"),
    )
    counts = stage(_count_tokens(texts.select("text")))
    vocabulary = Vocabulary(counts)
    network = WindowNetwork(
        _PADDING_INPUT_ID + 1, _N_DEDICATED_CLASSES + _N_SUFFIX_BUCKETS, radius
    )
    predictor = ClassPredictor(
        vocabulary, network, network.initial_weights(vocabulary.class_shares)
    )
    bucket_bounds = np.cumsum([0, *phase_sizes]).tolist()
    for step, (start, end) in enumerate(
        list(zip(bucket_bounds, bucket_bounds[1:])) * epochs
    ):
        phase_texts = texts.filter(F.col("lot").between(start, end - 1)).select("text")
        predictor = predictor.trained_on(phase_texts, learning_rate / (step + 1) ** 0.5)
    return MaskedLanguageModel(predictor, counts.select("token", "count"))


@frees_scratch
def score_documents(docs: DataFrame) -> DataFrame:
    """Train a model on `docs` and score every row with it. Empty input returns no rows."""
    return train_masked_model(docs).score(docs)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    def hash_strings(strings: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
        return np.fromiter(
            map(hash_fn, strings.to_numpy(zero_copy_only=False)), np.uint64
        ).view(np.int64)

    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    suffixes = pc.binary_slice(
        pc.binary_reverse(tokens.dictionary), 0, 2
    ).dictionary_encode()
    suffix_buckets = (
        hash_strings(suffixes.dictionary, zlib.crc32) % _N_SUFFIX_BUCKETS
    )[suffixes.indices.to_numpy()]
    indices = tokens.indices.to_numpy()
    non_empty = np.flatnonzero(pc.binary_length(tokens.dictionary).to_numpy()[indices])
    offsets = np.searchsorted(non_empty, token_lists.offsets.to_numpy())
    return TokenizedTexts(
        hash_strings(tokens.dictionary, xxhash.xxh64_intdigest),
        suffix_buckets,
        indices[non_empty],
        offsets,
    )


def _count_tokens_per_text(tokens: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """For each text, list every distinct `token` selected by `mask` with its occurrence count `n`."""
    n_texts = len(tokens.offsets) - 1
    n_distinct = max(len(tokens.hashes), 1)
    text_indices = np.repeat(np.arange(n_texts), np.diff(tokens.offsets))
    pair_keys, counts = np.unique(
        text_indices[mask] * n_distinct + tokens.numbers[mask], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [tokens.hashes[pair_keys % n_distinct], counts.astype(np.int32)], ["token", "n"]
    )
    offsets = np.searchsorted(pair_keys, np.arange(n_texts + 1) * n_distinct)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the suffix bucket (`ending`) and `count` of every distinct `token`."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in map(
            _tokenize, iter_text_slices(batch["text"] for batch in record_batches)
        ):
            counts = np.bincount(tokens.numbers, minlength=len(tokens.hashes))
            yield pa.record_batch(
                {"token": tokens.hashes, "ending": tokens.endings, "n": counts}
            ).filter(counts > 0)

    by_token = texts.mapInArrow(
        count_partition, "token long, ending long, n long"
    ).groupBy("token")
    return by_token.agg(F.min("ending").alias("ending"), F.sum("n").alias("count"))
